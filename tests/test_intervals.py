"""Test prediction intervals."""

import math
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from halfstar.models import additive
from halfstar.models.intervals import calibrate
from halfstar.sources.dataset import Dataset

SUPPORT_COLUMNS = ["item_support", "user_support"]


def test_intervals_achieve_target_coverage_on_holdout(spark, folders):
    data = Dataset(spark, folders["larger"])
    model = calibrate(
        additive.fit(data.ratings), data.probe.filter("hash(row_key) > 0"), 0.8
    )
    holdout_df = data.probe.filter("hash(row_key) <= 0").withColumnRenamed(
        "row_key", "request_id"
    )
    rows = pd.merge(model.serve(holdout_df).toPandas(), holdout_df.toPandas())
    assert rows.rating.between(rows.pred_low, rows.pred_high).mean() == pytest.approx(
        0.8, abs=0.03
    )
