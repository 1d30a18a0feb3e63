import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pricehorizon.llm.exact_dedup import ExactDeduplicator
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture
def places(tmp_path):
    return str(tmp_path / "landed files"), str(tmp_path / "store")


def append_to_source(spark, source_path, rows):
    with_conflicting_columns(table(spark, rows)).coalesce(2).write.mode(
        "append"
    ).parquet(source_path)


def collect_decisions(deduplicator):
    return {
        row.doc_id: (row.keep_id, row.group_size, row.kept)
        for row in deduplicator.decisions().collect()
    }


def test_state_persists_across_restarts_and_hash_collisions_are_not_merged(
    spark, places
):
    def create_deduplicator():
        return ExactDeduplicator(
            spark, *places, digest=lambda text: F.length(text).cast("string")
        )

    append_to_source(
        spark, places[0], [(5, "abc"), (2, "ABC"), (3, "xyz"), (4, "École")]
    )
    first_run = create_deduplicator().start(availableNow=True)
    first_run.awaitTermination()
    state = first_run.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == 2 and any(
        "rocksdb" in name for name in state["customMetrics"]
    )

    append_to_source(
        spark, places[0], [(1, "aBc"), (9, "XYZ"), (7, "école"), (8, "new text")]
    )
    assert collect_decisions(create_deduplicator().catch_up()) == {
        1: (5, 3, False),
        2: (5, 3, False),
        5: (5, 3, True),
        3: (9, 2, False),
        9: (9, 2, True),
        4: (4, 1, True),
        7: (7, 1, True),
        8: (8, 1, True),
    }


def test_batch_replay_is_idempotent(spark, places):
    class FailAfterWriteDeduplicator(ExactDeduplicator):
        def _record(self, batch_df, batch_id):
            super()._record(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was committed")

    append_to_source(spark, places[0], [(1, "same"), (2, "same")])
    with pytest.raises(StreamingQueryException):
        FailAfterWriteDeduplicator(spark, *places).catch_up()
    decisions = ExactDeduplicator(spark, *places).catch_up().decisions().collect()
    assert sorted(row[:4] for row in decisions) == [(1, 2, 2, False), (2, 2, 2, True)]


def test_edge_case_rows(spark, places):
    long_text = generate_text(1, 200_000)
    rows = [(1, None), (2, ""), (None, ""), (3, "twice"), (3, "twice")]
    rows += [(4, long_text), (5, long_text), (6, long_text + ".")]
    append_to_source(spark, places[0], rows)
    deduplicated = (
        ExactDeduplicator(spark, *places).catch_up().kept_documents().collect()
    )
    assert sorted(row.doc_id for row in deduplicated) == [
        2,
        3,
        5,
        6,
    ] and preserves_conflicting_columns(deduplicated)


def test_empty_table(spark, places):
    append_to_source(spark, places[0], [])
    assert collect_decisions(ExactDeduplicator(spark, *places)) == {}
    assert collect_decisions(ExactDeduplicator(spark, *places).catch_up()) == {}
