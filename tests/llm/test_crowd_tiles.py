"""Test candidate group tiling on synthetic texts generated from one template with low-cardinality slots."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from pricehorizon.llm.arrays import shingle_set
from pricehorizon.llm.crowd_tiles import CandidateGroupTiler
from pricehorizon.llm.near_dedup import NearDuplicateDetector
from pricehorizon.runtime import materialize, create_small_dataframe
from tests.llm.support import (
    apply_random_edits,
    cluster_by_similarity,
    table,
    generate_words,
)

MEMBER_SCHEMA = "crowd long, doc_id long, component long, size long, own long, extra array<long>, lacking array<long>"


def reaches(shared, union):
    return 100 * shared >= 85 * union


def generate_templated_texts(count, slot_cardinality):
    rng = random.Random(count)
    template = generate_words("form", 150)
    return [
        " ".join(
            f"{word}-{rng.randrange(slot_cardinality)}" if i % 15 == 7 else word
            for i, word in enumerate(template)
        )
        for _ in range(count)
    ]


def shingle_sets(texts):
    return [set(shingle_set(text.encode(), 5).tolist()) for text in texts]


def build_blocks(spark, sets, tile_size):
    doc_freq = Counter(shingle for hashes in sets for shingle in hashes)
    consensus = {
        shingle for shingle, count in doc_freq.items() if 2 * count > len(sets)
    }
    members = [
        (
            0,
            i,
            i,
            len(hashes),
            sum(doc_freq[shingle] == 1 for shingle in hashes),
            list(hashes - consensus),
            list(consensus - hashes),
        )
        for i, hashes in enumerate(sets)
    ]
    return CandidateGroupTiler(tile_size, reaches).blocks(
        materialize(create_small_dataframe(spark, members, MEMBER_SCHEMA))
    )


@pytest.mark.parametrize("values", [2, 8], ids=["dense", "branching"])
def test_every_similar_pair_shares_a_block(spark, values):
    texts = generate_templated_texts(500, values)
    texts += [
        apply_random_edits(text, i, 1 + i % 3) for i, text in enumerate(texts[:30])
    ]
    texts += [" ".join(text.split()[: 149 - i]) for i, text in enumerate(texts[30:34])]
    texts += [
        " ".join(left.split()[:120] + right.split()[120:])
        for left, right in zip(texts[40:140], texts[140:])
    ]
    sets = shingle_sets(texts)
    blocks = defaultdict(set)
    for block, doc_id in (
        build_blocks(spark, sets, tile_size=4).select("block", "doc_id").collect()
    ):
        blocks[doc_id].add(block)
    similar_pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if reaches(len(x & y), len(x | y))
    ]
    assert len(similar_pairs) > 100 and all(
        blocks[a] & blocks[b] for a, b in similar_pairs
    )


def test_block_assignments_scale_roughly_linearly_with_group_size(spark):
    n_small, n_large = (
        build_blocks(
            spark, shingle_sets(generate_templated_texts(count, 20)), 32
        ).count()
        for count in (1000, 8000)
    )
    assert n_large < 2 * 8 * n_small and n_large < 10 * 8000


def test_templated_text_clusters_match_brute_force(spark):
    texts = generate_templated_texts(400, 6)
    texts += [
        " ".join(left.split()[:120] + right.split()[120:])
        for left, right in zip(texts[:100], texts[100:])
    ]
    rows = (
        NearDuplicateDetector(0.85, leaf_size=2, tile_size=8)
        .classes(table(spark, enumerate(texts)))
        .collect()
    )
    assert {row.doc_id: row.component_id for row in rows} == cluster_by_similarity(
        dict(enumerate(texts)), "0.85"
    )
