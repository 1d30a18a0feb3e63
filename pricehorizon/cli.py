"""Command-line interface: ``pricehorizon JOB INPUT OUTPUT [options]``."""

import argparse
import datetime
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pricehorizon.jobs import (
    ablation,
    added_series,
    bar_diagnostics,
    baseline,
    end_to_end,
    explore,
    features,
    ingest,
    learner_search,
    per_panel,
    point_in_time,
    refresh,
    scoring,
    source_drivers,
    streams,
    training,
)
from pricehorizon.models.suite import Recipe
from pricehorizon.models.tuning import Budget, Range
from pricehorizon.plans.catalog import QUERIES
from pricehorizon.runtime import get_session
from pricehorizon.sources.folders import InputError
from pricehorizon.sources.stored_table import StoredTable
from pricehorizon.sources.tables import write_table


def run_query(spark: SparkSession, input_dir: str, output_dir: str, query: str) -> None:
    """Run a predefined query on the input tables and write the result to a table named after the query."""
    write_table(QUERIES[query](spark, input_dir), output_dir, query)


def run_export(spark: SparkSession, stored_table: str, output_dir: str) -> None:
    """Export the current snapshot of a refresh or streaming job's table to the plain Parquet table ``export``."""
    write_table(StoredTable.open(spark, stored_table).read(), output_dir, "export")


# Every job takes a SparkSession, an input path and an output path, followed by its options.
JOBS: dict[str, Callable] = {
    "run": end_to_end.run_stages,
    "ingest": ingest.run_ingest,
    "features": features.run_features,
    "load-files": features.run_file_load,
    "file-features": features.run_file_features,
    "explore": explore.run_exploration,
    "explore-files": explore.run_file_exploration,
    "explore-catalog": added_series.run_catalog_exploration,
    "evaluate-series": added_series.run_series_evaluation,
    "diagnose-bars": bar_diagnostics.run_bar_diagnostics,
    "source-model": source_drivers.run_source_model,
    "ablate-drivers": ablation.run_driver_ablation,
    "search-learners": learner_search.run_learner_search,
    "train": training.run_training,
    "train-resumably": training.run_resumable_training,
    "forecast": training.run_forecast,
    "save-models": scoring.run_suite_fit,
    "score-files": scoring.run_file_scoring,
    "save-linear-model": training.run_linear_fit,
    "baseline-forecast": baseline.run_baseline_forecast,
    "baseline-validation": baseline.run_validation,
    "backtest": baseline.run_year_backtest,
    "point-in-time-backtest": point_in_time.run_point_in_time_backtest,
    "outlook": baseline.run_outlook,
    "panel-elastic-nets": per_panel.run_panel_elastic_nets,
    "upsert-macro": refresh.run_macro_upsert,
    "refresh-panels": refresh.run_panel_refresh,
    "panel-changes": refresh.run_panel_changes,
    "refresh-features": refresh.run_feature_refresh,
    "stream": streams.run_stream,
    "export": run_export,
    "query": run_query,
}

# The argparse settings for each job parameter.
_OPTIONS = {
    "key": {
        "help": "the column that identifies a panel: panel_id, or study_id after the ingest job"
    },
    "aliases": {
        "type": json.loads,
        "help": 'header names to read as series, such as {"Brent": "oil"}',
    },
    "series": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "the series of a panel; default: the usual twelve",
    },
    "models": {"help": "the folder that save-models wrote"},
    "store": {"help": "the folder that keeps finished fits from run to run"},
    "only_first": {
        "action": "store_true",
        "help": "end after the first booster; a later run goes on from there",
    },
    "penalty": {
        "type": float,
        "help": "the weight of the squared coefficients; default 1",
    },
    "gap": {
        "type": int,
        "help": "months to leave out before each validation or holdout period; default 0",
    },
    "stage": {"choices": list(end_to_end.STAGES), "help": "run only this stage"},
    "year": {"type": int, "help": "the calendar year to forecast"},
    "cutoff": {
        "type": datetime.date.fromisoformat,
        "help": "loads before this date form the initial table",
    },
    "until": {
        "type": datetime.date.fromisoformat,
        "help": "leave out what is dated on or after this date",
    },
    "query": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": f"one of: {', '.join(QUERIES)}",
    },
    "table": {
        "choices": list(streams.LIVE_TABLES),
        "help": "the table to keep current",
    },
    "every": {
        "help": "keep running with this pause between batches, such as '5 minutes'"
    },
}


def _add_recipe_options(parser: argparse.ArgumentParser) -> None:
    default_trees = [Budget.trees.low, Budget.trees.high]
    parser.add_argument(
        "--trials", type=int, default=Budget.trials, help="settings to try per booster"
    )
    parser.add_argument(
        "--trees", type=int, nargs=2, default=default_trees, metavar=("FEWEST", "MOST")
    )
    parser.add_argument(
        "--families",
        type=int,
        default=Budget.families,
        help="fits per fold that the trials share",
    )
    parser.add_argument(
        "--waves",
        type=int,
        default=Budget.waves,
        help="waves of pilot fits that choose the families",
    )
    parser.add_argument(
        "--untuned",
        action="store_true",
        help="use the boosters' default settings without a search",
    )
    parser.add_argument(
        "--correction-weight",
        type=float,
        help="a fixed momentum weight in place of its search",
    )


def _pop_recipe(options: dict) -> Recipe:
    budget_kwargs = {
        name: options.pop(name) for name in ("trials", "families", "waves")
    }
    budget = Budget(trees=Range(*options.pop("trees")), **budget_kwargs)
    return Recipe(
        None if options.pop("untuned") else budget,
        correction_weight=options.pop("correction_weight", None),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricehorizon", description="Monthly price panels and forecasts on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, input_param, _, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument("input", metavar=input_param.name.upper())
        subparser.add_argument("output", metavar="OUTPUT_DIR")
        for param in option_params:
            if param.name == "recipe":
                _add_recipe_options(subparser)
            elif param.name in _OPTIONS:
                required = param.default is param.empty
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    required=required,
                    **_OPTIONS[param.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    parser = _build_parser()
    options = {
        name: value
        for name, value in vars(parser.parse_args(argv)).items()
        if value is not None
    }
    job = JOBS[options.pop("job")]
    input_path = options.pop("input")
    output_dir = options.pop("output")
    if "recipe" in inspect.signature(job).parameters:
        try:
            options["recipe"] = _pop_recipe(options)
        except ValueError as exc:
            parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        job(get_session(), input_path, output_dir, **options)
    except InputError as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
