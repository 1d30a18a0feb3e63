"""Tests for the price driver importance jobs: leave-one-series-out ablation and per-source regression weights."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricehorizon.columns import DRIVERS, MONTH
from pricehorizon.jobs.ablation import run_driver_ablation
from pricehorizon.jobs.ingest import read_catalog_entries, read_feeds
from pricehorizon.jobs.source_drivers import run_source_model, source_momentum
from pricehorizon.models.elastic_net import ElasticNet
from pricehorizon.models.learner import forecast, score_folds
from pricehorizon.operators import feeds
from pricehorizon.operators.features import (
    FEATURE_NAMES,
    add_features,
    get_dependent_features,
)
from pricehorizon.operators.scoring import compute_accuracy_metrics
from tests import brute_force
from tests.support import to_pandas, table


def test_dropping_series_removes_exactly_its_dependent_features(spark):
    panels_df = table(spark, "raw_panels", [])
    for series in ("oil", "dollar", "bond_yield", "stock"):
        remaining_columns = add_features(panels_df.drop(series), ["panel_id"]).columns
        assert get_dependent_features(series) == [
            name for name in FEATURE_NAMES if name not in remaining_columns
        ]


def test_ablation_matches_full_refit(spark, features_path, split, tmp_path):
    impact_pdf = to_pandas(
        run_driver_ablation(spark, features_path, str(tmp_path))
    ).set_index("left_out")
    removed_features = (
        pd.read_parquet(tmp_path / "removed_features")
        .query("left_out == 'oil'")["feature_name"]
        .tolist()
    )
    fitted = ElasticNet(
        [name for name in FEATURE_NAMES if name not in removed_features]
    ).cross_fit(split.train)
    expected = [
        65 - len(removed_features),
        score_folds(split.train, fitted.fold_models).first().cv_mse,
        compute_accuracy_metrics(forecast(fitted.model, split.test.rows), [])
        .first()
        .rmse_return,
    ]
    assert impact_pdf.loc[
        "oil", ["feature_count", "cv_mse", "test_rmse"]
    ].tolist() == pytest.approx(expected, rel=1e-9)
    assert (
        set(impact_pdf.index) == {"none", *DRIVERS}
        and impact_pdf["cv_ratio"].idxmax() == "oil"
    )
    assert (
        impact_pdf.loc["stock"].tolist() == impact_pdf.loc["none"].tolist()
        and impact_pdf.loc["none", "test_ratio"] == 1
    )


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_source_weights_match_dense_ridge_solution(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    entries_df = read_catalog_entries(spark, data_dir)
    panels_df = feeds.build_catalog_panels(
        entries_df, feeds.aggregate_source_months(read_feeds(spark, data_dir))
    )
    monthly_pdf = to_pandas(
        panels_df.join(entries_df, list(feeds.ENTRY_KEYS))
    ).sort_values(MONTH)
    levels = monthly_pdf.groupby(list(feeds.ENTRY_KEYS))["value"]
    monthly_pdf["moved"] = monthly_pdf["value"] / levels.shift(3).replace(0, np.nan) - 1
    monthly_pdf["label"] = (
        levels.shift(-3) / monthly_pdf["value"].replace(0, np.nan) - 1
    )
    labeled_pdf = monthly_pdf.query("series == 'price'").dropna(subset="label")
    months = labeled_pdf[MONTH].unique()
    train_labels = labeled_pdf[
        labeled_pdf[MONTH].isin(months[: len(months) * 85 // 100])
    ].set_index(["study_id", MONTH])["label"]

    actual_pdf = to_pandas(run_source_model(spark, data_dir, str(tmp_path))).set_index(
        list(feeds.SOURCE_KEYS)
    )
    momentum_pdf = monthly_pdf.pivot_table(
        "moved", ["study_id", MONTH], list(feeds.SOURCE_KEYS), "first"
    )
    design_matrix = (
        momentum_pdf.reindex(index=train_labels.index, columns=actual_pdf.index)
        .fillna(0)
        .to_numpy()
    )
    intercept, *weights = brute_force.ridge(design_matrix, train_labels.to_numpy(), 1.0)
    np.testing.assert_allclose(
        actual_pdf[["weight", "intercept"]],
        [(weight, intercept) for weight in weights],
        atol=1e-7,
    )
    entries_pdf = to_pandas(entries_df)
    entries_pdf["trained"] = entries_pdf["study_id"].where(
        entries_pdf["study_id"].isin(train_labels.index.levels[0])
    )
    assert (
        actual_pdf["study_count"].to_dict()
        == entries_pdf.groupby(list(feeds.SOURCE_KEYS))["trained"].nunique().to_dict()
    )
    assert pd.read_parquet(tmp_path / "fit_summary")["converged"].item()
    assert pd.read_parquet(tmp_path / "metrics")["forecast_count"].item() == len(
        labeled_pdf
    ) - len(train_labels)


def test_source_momentum_final_stage_explodes_without_join(spark, awkward_data, capsys):
    entries_df = read_catalog_entries(spark, awkward_data).withColumn(
        "input_no", F.length("source_id")
    )
    source_momentum(
        entries_df, feeds.aggregate_source_months(read_feeds(spark, awkward_data)), 99
    ).explain()
    last_stage = capsys.readouterr().out.partition("Exchange")[0]
    assert "Join" not in last_stage and "Generate" in last_stage
