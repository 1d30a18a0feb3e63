"""Synthetic text generators and pure-Python reference implementations of the operators."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = {
    "document": 1,
    "spans": 2,
    "lines": 3,
    "kept": 4,
    "identity": 5,
    "digest": 6,
    "a.b": 7,
}

# Make Spark plan joins on a table of a few hundred kilobytes as it would on a very large one.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(list(rows), schema)


def with_conflicting_columns(documents_df):
    return documents_df.select(
        "*", *(F.lit(value).alias(name) for name, value in CONFLICTING_COLUMNS.items())
    )


def preserves_conflicting_columns(rows):
    return all(
        row[name] == value
        for row in rows
        for name, value in CONFLICTING_COLUMNS.items()
    )


def max_rows_per_partition(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def generate_words(seed, count, vocabulary=1_000_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(seed, count, vocabulary=1_000_000):
    return " ".join(generate_words(seed, count, vocabulary))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_component_labels(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def cluster_by_similarity(texts, threshold):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    ]
    return find_component_labels(texts, edges)


def repeated_bytes(texts, width):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + width] for text in encoded for i in range(len(text) - width + 1)
    )
    return [
        _find_duplicate_spans(
            text,
            [
                i
                for i in range(len(text) - width + 1)
                if counts[text[i : i + width]] > 1
            ],
            width,
        )
        for text in encoded
    ]


def without_repeated_bytes(texts, width):
    return [
        bytes(_drop_masked((text or "").encode(), mask))
        for text, mask in zip(texts, repeated_bytes(texts, width))
    ]


def without_repeated_words(texts, width):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = [word.decode() for word in (text or "").encode().split()]
        duplicate_starts = []
        for i in range(len(words) - width + 1):
            if (window := tuple(words[i : i + width])) in seen:
                duplicate_starts.append(i)
            seen.add(window)
        deduplicated[doc_id] = _drop_masked(
            words, _find_duplicate_spans(words, duplicate_starts, width)
        )
    return deduplicated


def group_rows_by(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def _find_duplicate_spans(items, starts, width):
    mask = bytearray(len(items))
    for start in starts:
        mask[start : start + width] = b"\1" * width
    return mask


def _drop_masked(items, mask):
    return [item for item, is_masked in zip(items, mask) if not is_masked]
