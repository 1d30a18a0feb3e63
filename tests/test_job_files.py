"""Tests for job inputs, outputs and error handling on invalid input."""

from types import SimpleNamespace

import pandas as pd
import pytest

from pricehorizon import cli
from pricehorizon.columns import MONTH, SERIES
from pricehorizon.jobs.features import read_features, run_features, run_file_load
from pricehorizon.jobs.ingest import run_ingest
from pricehorizon.operators.features import FEATURE_TABLE_COLUMNS
from pricehorizon.runtime import get_shared_dir, create_small_dataframe, new_work_dir
from pricehorizon.sources.csv_folders import write_csv
from pricehorizon.sources.folders import InputError
from pricehorizon.sources.tables import table_path
from tests.support import (
    parse_date,
    parse_timestamp,
    month,
    collect_sorted_tuples,
    write_inputs,
)


def read_distinct_csv_lines(directory) -> list[str]:
    return sorted(
        {
            line
            for part_file in directory.glob("*.csv")
            for line in part_file.read_text().splitlines()
        }
    )


def test_ingest_job_matches_hand_computed_output(spark, tmp_path):
    loaded_at = parse_timestamp("2021-01-01")
    corrected_at = parse_timestamp("2021-02-01")
    input_dir = write_inputs(
        spark,
        tmp_path / "in",
        studies=[(7, None, parse_date("2020-01-15"), parse_date("2020-05-01"))],
        series_catalog=[
            (7, "price", "market", "P"),
            (7, "oil", "macro", "O"),
            (7, "gold", "market", "p"),
        ],
        market_bars=[
            ("P", parse_timestamp("2020-01-20"), 99.0, None, loaded_at),
            ("P", parse_timestamp("2020-03-02"), 1.0, None, loaded_at),
            ("P", parse_timestamp("2020-03-09"), 50.0, None, loaded_at),
            ("P", parse_timestamp("2020-03-09"), 2.0, None, corrected_at),
            ("P", parse_timestamp("2020-05-01"), 77.0, None, loaded_at),
        ],
        macro_observations=[("O", parse_date("2020-05-01"), 8.0, None, loaded_at)],
    )
    for _ in range(2):
        run_ingest(spark, input_dir, str(tmp_path))
        assert read_distinct_csv_lines(tmp_path / "panels") == [
            "2020-02-01,7,,,,,,,,,,,,",
            "2020-03-01,7,1.5,,,,,,,,,,,",
            "2020-04-01,7,1.5,,,,,,,,,,,",
            "2020-05-01,7,1.5,,,,,,,,,,,8.0",
            ",".join([MONTH, "study_id", *SERIES]),
        ]
    assert pd.read_parquet(tmp_path / "skipped_series").values.tolist() == [
        [7, "gold", "market", "p", "no_source"]
    ]
    missing_counts = pd.read_parquet(tmp_path / "missing_values").set_index("series")[
        "missing_count"
    ]
    assert missing_counts[["price", "oil", "gold"]].tolist() == [1, 3, 4]


def test_feature_job_writes_header_and_row_counts(spark, small_data, tmp_path):
    panels_path = table_path(small_data, "raw_panels")
    run_features(spark, panels_path, str(tmp_path))
    *rows, header = read_distinct_csv_lines(tmp_path / "features")
    assert header.split(",") == [MONTH, "panel_id", *FEATURE_TABLE_COLUMNS]
    assert pd.read_parquet(tmp_path / "row_counts").values.tolist() == [
        [len(pd.read_parquet(panels_path)), len(rows)]
    ]


@pytest.mark.parametrize(
    "header, lacking",
    [("panel_id,price", MONTH), ("month_start,panel_id,gold", "price")],
)
def test_feature_job_reports_missing_column(spark, tmp_path, header, lacking):
    (tmp_path / "panels.csv").write_text(header)
    with pytest.raises(InputError, match=f": {lacking}"):
        run_features(spark, str(tmp_path / "panels.csv"), str(tmp_path))


def test_read_features_rejects_raw_panels(spark, small_data):
    with pytest.raises(InputError, match="return_1m"):
        read_features(spark, table_path(small_data, "raw_panels"))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'say "a,b"',
        "two\nlines",
        "crlf\r\nend",
        "back\\slash",
        "#é",
    ]
    df = create_small_dataframe(
        spark,
        [(text, 0.1 + 0.2, month(0)) for text in texts],
        f"name string, x double, {MONTH} date",
    )
    assert collect_sorted_tuples(
        write_csv(df, str(tmp_path), "rows")
    ) == collect_sorted_tuples(df)


def test_file_load_reads_directory_and_quarantines_invalid_input(spark, tmp_path):
    # Synthetic input files; the second is deliberately corrupted.
    (tmp_path / "in" / "desk a").mkdir(parents=True)
    (tmp_path / "in" / "desk a" / "good.csv").write_bytes(
        b"\xef\xbb\xbfBrent,Date,price\r\n2,2020-01-01,3\r\n4,soon,5"
    )
    (tmp_path / "in" / "binary.csv").write_bytes(b"\xff\xfe\x00\x01")
    loaded_df = run_file_load(
        spark, str(tmp_path / "in"), str(tmp_path), aliases={"Brent": "oil"}
    )
    assert collect_sorted_tuples(
        loaded_df, "line_no", MONTH, "price", "oil", "gold"
    ) == [(2, month(0), 3.0, 2.0, None)]
    assert sorted(pd.read_parquet(tmp_path / "quarantine")["reason"]) == [
        "bad_date",
        "no_date",
    ]


def test_work_dir_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_work_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_cli_runs_query_and_reports_missing_input(
    command, small_data, tmp_path, capsys
):
    assert command("query", small_data, tmp_path, "--query", "forecast_accuracy") == 0
    assert "trend" in set(pd.read_parquet(tmp_path / "forecast_accuracy")["model_name"])
    assert command("train", tmp_path / "nowhere", tmp_path) == 1
    assert "Cannot find the feature table" in capsys.readouterr().err
