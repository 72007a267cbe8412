"""Values of regions spread to their cells, on made-up places and over a small table."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from terrahex.plans import jobs

HOUR = dt.datetime(2024, 1, 1, 10)


@pytest.fixture()
def plan_of(spark, capsys):
    """The text of a plan that is neither adapted later nor has broadcasts, as for large tables."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for k, v in conf.items():
        spark.conf.set(k, v)

    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    yield text
    for k in conf:
        spark.conf.unset(k)


def test_cell_hours_behind_regions_are_computed_once(spark, data_dir, plan_of):
    plan = plan_of(jobs.air_cell_hour_regional(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 2  # of the readings, and of their coordinates alone
