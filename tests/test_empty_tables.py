"""Statistics and scaling of tables without rows."""

from __future__ import annotations

from matchform.ml.prepare import standardize


def test_scaling_nothing_gives_nothing(spark):
    assert standardize(spark.createDataFrame([], "features array<double>, label int")).count() == 0
