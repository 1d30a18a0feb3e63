"""Tests that large feature tables are written as gzipped CSV."""

import gzip

from pricehorizon.jobs import features
from pricehorizon.sources.tables import table_path
from tests.support import (
    panel_records,
    random_walk,
    collect_sorted_tuples,
    write_inputs,
)


def test_large_feature_table_is_gzipped_with_identical_content(
    spark, tmp_path, monkeypatch
):
    data_dir = write_inputs(
        spark, tmp_path, raw_panels=panel_records(1, price=random_walk(1, 200))
    )
    panels_path = table_path(data_dir, "raw_panels")
    features_dir = tmp_path / features.FEATURES
    expected = collect_sorted_tuples(
        features.run_features(spark, panels_path, data_dir)
    )
    [uncompressed] = (
        part_file.read_bytes() for part_file in features_dir.glob("*.csv")
    )

    monkeypatch.setattr(features, "PLAIN_CSV_ROWS", 199)
    assert (
        collect_sorted_tuples(features.run_features(spark, panels_path, data_dir))
        == expected
    )
    [compressed] = (part_file.read_bytes() for part_file in features_dir.glob("part-*"))
    assert gzip.decompress(compressed) == uncompressed and len(compressed) < 0.55 * len(
        uncompressed
    )
    assert (
        collect_sorted_tuples(features.read_features(spark, str(features_dir)))
        == expected
    )
