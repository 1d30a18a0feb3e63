from collections import Counter

import pytest

import corpus_pipeline
from pricehorizon.llm.queries import read_documents
from tests.llm.support import (
    apply_random_edits,
    preserves_conflicting_columns,
    cluster_by_similarity,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, copy int, n_lines int"
FOOTER = "This is the footer that is on all of the pages of the site."


def write_corpus(spark, data_dir, rows):
    documents_df = table(spark, [(*row, None, 11, 12, 13) for row in rows], SCHEMA)
    with_conflicting_columns(documents_df).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def finished_run(spark, small_data, tmp_path_factory):
    """Run all stages on the sample corpus plus synthetic edge cases and return the run directory."""
    rows = [row[:4] for row in read_documents(spark, small_data).collect()]
    longest_text = max((text for _, text, _, _ in rows), key=len)
    rows = [
        (doc_id, f"{text}\n{FOOTER}" if doc_id < 20 else text, *rest)
        for doc_id, text, *rest in rows
    ]
    rows += [
        (-1, None, "en", "src0"),
        (-2, "", None, None),
        (-3, "1234 ?!", "en", "src0"),
        (-4, "漢字だけ", None, "src0"),
    ]
    rows += [(9001, apply_random_edits(longest_text, 1, 2), None, None)]
    rows += [(9002, "It is the only one of the kind. " * 5000, "en", None)] * 2
    run_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, write_corpus(spark, run_dir, rows), str(run_dir))
    return run_dir


def test_each_stage_produces_expected_output(spark, finished_run):
    names = ["documents.parquet", *(name for name, _ in corpus_pipeline.STAGES)]
    stage_dfs = [spark.read.parquet(str(finished_run / name)) for name in names]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, line_deduped, near_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    assert {row.doc_id for row in raw} - {row.doc_id for row in filtered} == {
        -1,
        -2,
        -3,
        -4,
    }
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [19]
    assert len(line_deduped) == len(filtered) and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    cluster_ids = cluster_by_similarity(
        {row.doc_id: row.text for row in line_deduped}, "0.8"
    )
    assert (
        sorted(row.doc_id for row in near_deduped) == sorted(set(cluster_ids.values()))
        and cluster_ids[9001] != 9001
    )
    copies = Counter(row.doc_id for row in mixed)
    assert set(copies) < set(cluster_ids.values()) and 1 < max(copies.values()) <= 3
    assert preserves_conflicting_columns(mixed) and {
        (row.score, row.copy, row.n_lines) for row in mixed
    } == {(11, 12, 13)}
    assert Counter(row.doc_id for row in encoded) == copies and all(
        row.round_trip for row in encoded
    )


def test_rerun_reuses_completed_stages(spark, finished_run):
    files_before = sorted(finished_run.rglob("*.parquet"))
    assert not corpus_pipeline.run(
        spark, str(finished_run), str(finished_run)
    ).isEmpty()
    assert sorted(finished_run.rglob("*.parquet")) == files_before


def test_changed_input_is_reprocessed_and_ties_are_broken_by_smallest_id(
    spark, tmp_path
):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path / "old", []), str(tmp_path)
    ).isEmpty()
    rows = [(doc_id, "It is the same short text.", "en", "web") for doc_id in (5, 3)]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path / "new", rows), str(tmp_path)
    )
    assert [row.doc_id for row in encoded_df.collect()] == [3]


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
