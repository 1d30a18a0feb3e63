"""Compare the exact corpus reports with their reference SQL on the sample corpus and on edge cases."""

import duckdb
import pytest

from pricehorizon.llm import queries, queries_sql
from tests.llm.support import apply_random_edits, generate_text, table
from tests.support import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def awkward_corpus(spark, tmp_path_factory):
    footer = "All rights reserved by the Société Anonyme."
    texts = [
        f"{generate_text(i % 4, 30)}\r\n\v{footer}\n{generate_text(i, i)}"
        for i in range(12)
    ]
    texts += [
        None,
        "",
        "\n",
        "É",
        "é",
        "E",
        "e",
        "no break",
        footer.lower(),
        "again " * 50,
    ]
    texts += [
        apply_random_edits(generate_text("near", 200), seed, seed) for seed in range(6)
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    table(spark, enumerate(texts)).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("corpus", ["data", "awkward_corpus"])
@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.line_dedup, queries_sql.LINE_DEDUP),
        (queries.near_dedup, queries_sql.NEAR_DEDUP),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
    ],
    ids=["exact", "line", "near", "substring"],
)
def test_report_matches_reference_sql(spark, request, corpus, report, statement):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        connection.register(
            "documents", queries.read_documents(spark, data_dir).toArrow()
        )
        expected = connection.sql(statement).to_arrow_table().to_pandas()
    assert_same_rows(to_pandas(report(spark, data_dir)), expected)
