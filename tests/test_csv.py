"""Stage tables as CSV files: every value comes back as it was."""

from __future__ import annotations

import datetime as dt
import gzip
import math

from matchform.plans import jobs


def test_stages_by_csv_give_the_model_table(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    expected = jobs.model_table(spark, folder)
    for _ in range(2):
        got = jobs.csv_stage_chain(spark, folder, str(tmp_path))
        assert got.schema.simpleString() == expected.schema.simpleString()
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
