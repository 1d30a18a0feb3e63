import random

import pytest

from pricehorizon.llm.components import connected_components
from pricehorizon.llm.documents import select_texts_with_id
from pricehorizon.llm.lsh_forest import LshForest
from pricehorizon.llm.near_dedup import NearDuplicateDetector
from tests.llm.support import (
    apply_random_edits,
    group_rows_by,
    preserves_conflicting_columns,
    max_rows_per_partition,
    generate_text,
    shingles,
    cluster_by_similarity,
    find_component_labels,
    table,
    with_conflicting_columns,
    generate_words,
)


def corpus():
    chain = generate_words("chain", 400)
    template = generate_text("template", 100)
    texts = [
        apply_random_edits(generate_text("family", 150), seed, seed % 5)
        for seed in range(150)
    ]
    texts += [" ".join(chain[i : i + 120]) for i in range(0, 280, 7)]
    texts += [f"{template} {generate_text(i, 5 + i % 12)}" for i in range(60)]
    texts += [None, "", " ", "two words", "TWO  words", "Éa", "éa"]
    texts += [
        generate_text("long", 20_000),
        apply_random_edits(generate_text("long", 20_000), 1, 50),
    ]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("leaf_size", "tile_size"), [(32, 512), (2, 16)])
def test_clusters_match_brute_force_across_leaf_and_tile_sizes(
    spark, leaf_size, tile_size
):
    texts = corpus()
    rows = (
        NearDuplicateDetector(0.85, leaf_size=leaf_size, tile_size=tile_size)
        .classes(table(spark, texts.items()))
        .collect()
    )
    assert {row.doc_id: row.component_id for row in rows} == cluster_by_similarity(
        texts, "0.85"
    )
    assert all(row.n_shingles == len(shingles(texts[row.doc_id])) for row in rows)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_edge_case_rows_and_pair_exactly_at_threshold(spark):
    at_threshold = generate_words(1, 104)
    below_threshold = generate_words(2, 104)
    rows = [
        (1, " ".join(at_threshold)),
        (2, " ".join(at_threshold[:84])),
        (3, " ".join(below_threshold)),
        (4, " ".join(below_threshold[:83])),
    ]
    rows += [rows[0], rows[1], (None, rows[0][1]), (None, None), (5, None), (6, None)]
    deduplicated = (
        NearDuplicateDetector()
        .drop(with_conflicting_columns(table(spark, rows)))
        .collect()
    )
    assert sorted(row.doc_id or 0 for row in deduplicated) == [
        0,
        0,
        1,
        3,
        4,
        5,
        6,
    ] and preserves_conflicting_columns(deduplicated)


def test_null_ids_do_not_cause_skew_and_duplicate_ids_are_pruned_before_shuffle(spark):
    rows = [(None if i % 2 else 7, generate_text(i % 4, 30)) for i in range(800)]
    result_df, reversed_result_df = (
        NearDuplicateDetector().drop(table(spark, input_rows).repartition(8))
        for input_rows in (rows, rows[::-1])
    )
    assert result_df.count() == 401 and max_rows_per_partition(result_df) < 200
    assert (
        result_df.where("doc_id = 7").collect()
        == reversed_result_df.where("doc_id = 7").collect()
    )
    assert (
        "row_number(), 1, Partial"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_table(spark):
    assert NearDuplicateDetector().drop(table(spark, [])).collect() == []


def test_leaves_do_not_exceed_leaf_size(spark):
    documents_df = table(
        spark, ((i, f"{generate_text('same', 300)} tail{i}") for i in range(200))
    )
    forest = LshForest(trees=3, leaf_size=8, shingle_words=5)
    assignments = (
        forest.place(forest.sign(select_texts_with_id(documents_df, "doc_id", "text")))
        .dropna(subset="leaf")
        .collect()
    )
    assert (
        max(
            len({row.doc_id for row in leaf})
            for leaf in group_rows_by(assignments, "leaf").values()
        )
        == 8
    )


def test_connected_components_of_shuffled_path_star_and_cycles(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((900, node) for node in range(100, 400))]
    edges += [(1000, 1000), (2001, 2000), (2000, 2001)]
    actual = dict(
        connected_components(table(spark, edges, "one long, other long")).collect()
    )
    expected = find_component_labels({node for edge in edges for node in edge}, edges)
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_plan_size_estimates_do_not_compound_across_iterations(spark):
    path = random.Random(2).sample(range(60), 60)
    components_df = connected_components(
        table(spark, zip(path, path[1:]), "one long, other long")
    )
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**200
    )
