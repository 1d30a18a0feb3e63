"""Time series diagnostics job for market sources at their native frequency."""

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.jobs.explore import write_tables
from pricehorizon.operators import history_diagnostics
from pricehorizon.operators.bars import CLOSE, TICKER, TIME, current_bars
from pricehorizon.runtime import materialize
from pricehorizon.sources.tables import read_table, write_table


def run_bar_diagnostics(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Test each market source's closing prices for a unit root and compute the autocorrelation of their changes.

    Writes ``stationarity``, ``autocorrelation`` and ``partial_autocorrelation`` with confidence bands,
    ``untested_sources`` with skip reasons, and ``findings``. Returns the findings, one row per source.
    """
    bars = materialize(current_bars(read_table(spark, input_dir, "market_bars")))
    findings = write_table(
        history_diagnostics.HistoryDiagnostics(TICKER, TIME, CLOSE).of(bars),
        output_dir,
        "findings",
    )
    unit_root_df = history_diagnostics.unit_root_table(findings, TICKER)
    tables = {
        "stationarity": unit_root_df.drop("reason"),
        "untested_sources": unit_root_df.where("reason IS NOT NULL").select(
            *TICKER, "form", "value_count", "reason"
        ),
        "autocorrelation": history_diagnostics.autocorrelation_table(findings, TICKER),
        "partial_autocorrelation": history_diagnostics.partial_autocorrelation_table(
            findings, TICKER
        ),
    }
    write_tables(spark, tables, output_dir)
    return findings
