from pricehorizon.llm.line_dedup import remove_repeated_lines
from pricehorizon.llm.steps import session_settings
from tests.llm.support import (
    LARGE_INPUT_SETTINGS,
    preserves_conflicting_columns,
    max_rows_per_partition,
    generate_text,
    table,
    with_conflicting_columns,
)

BOILERPLATE_LINE = "Subscribe to the newsletter of this café"


def run_line_dedup(spark, rows):
    result = remove_repeated_lines(table(spark, rows)).collect()
    return {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in result}


def test_keeps_frequent_line_only_in_document_with_largest_id(spark):
    case_variant = BOILERPLATE_LINE.replace("Subscribe", "SUBSCRIBE")
    rows = [
        (1, f"a\n{BOILERPLATE_LINE}\nb"),
        (2, f"\t{case_variant} \r\n"),
        (3, BOILERPLATE_LINE),
        (4, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\nc"),
    ]
    rows += [
        (9, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (10, BOILERPLATE_LINE.upper()),
    ]
    assert run_line_dedup(spark, rows) == {
        1: ("a\nb", 3, 1),
        2: ("", 2, 1),
        3: ("", 1, 1),
        4: ("c", 3, 2),
        9: (f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}", 2, 0),
        10: (BOILERPLATE_LINE.upper(), 1, 0),
    }


def test_keeps_lines_below_length_or_document_frequency_threshold(spark):
    rows = [(doc_id, BOILERPLATE_LINE[1:]) for doc_id in range(10, 20)] + [
        (doc_id, BOILERPLATE_LINE) for doc_id in (1, 2, 3, 4, 4, None)
    ]
    assert not any(
        n_dropped for _, _, n_dropped in run_line_dedup(spark, rows).values()
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(f"{BOILERPLATE_LINE}\nline {i}" for i in range(50_000))
    rows = [
        (0, long_text),
        (1, None),
        (2, ""),
        (None, BOILERPLATE_LINE),
        *((doc_id, BOILERPLATE_LINE) for doc_id in (3, 3, 4, 5, 6)),
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    expected = {
        (0, 100_000, 50_000),
        (1, 1, 0),
        (2, 1, 0),
        (None, 1, 0),
        (3, 1, 1),
        (4, 1, 1),
        (5, 1, 1),
        (6, 1, 0),
    }
    assert {(row.doc_id, row.n_lines, row.n_dropped) for row in result} == expected


def test_custom_column_names_and_output_column_collision(spark):
    documents_df = table(
        spark, [(1, "x\ny", "old")], "id int, body string, N_LINES string"
    )
    result = remove_repeated_lines(documents_df, id_col="id", text_col="body").first()
    assert result.asDict() == {"id": 1, "body": "x\ny", "n_lines": 2, "n_dropped": 0}


def test_null_ids_do_not_cause_partition_skew(spark):
    rows = [
        (None if i % 4 else i, f"{BOILERPLATE_LINE}\n{generate_text(i, 40)}")
        for i in range(2000)
    ]
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        assert (
            max_rows_per_partition(
                remove_repeated_lines(table(spark, rows).repartition(8))
            )
            < 750
        )


def test_empty_table(spark):
    assert run_line_dedup(spark, []) == {}
