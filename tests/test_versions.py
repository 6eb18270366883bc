"""Tests for SCD Type 2 versioning of regular and hot keys. All patients and bookings are synthetic."""

from __future__ import annotations

import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import collect_sorted_rows
from tests.test_plans import plan_of
from wardlight.operators import versions

PATIENTS = [str(i) for i in range(20)]


def test_scd2_shuffles_and_sorts_regular_keys_once_and_partitions_only_hot_keys_by_day(
    spark,
):
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'walk-in', string(id % 5000)) AS key",
        "timestamp_seconds(id * 600) AS time",
        "1 AS value",
    )
    with patch.object(versions, "_changes", wraps=versions._changes) as changes_spy:
        result = versions.build_scd2_versions(df, "key", "time", ["value"], ties=["id"])
    assert set(collect_sorted_rows(changes_spy.call_args.args[0], "key")) == {
        ("walk-in",)
    }
    regular_keys_plan = plan_of(result).partition("FileScan")[0]
    assert (regular_keys_plan.count("Exchange"), regular_keys_plan.count("Sort [")) == (
        1,
        1,
    )
    assert collect_sorted_rows(result.agg(count("*"), F.sum("observations"))) == [
        (5001, 30_000)
    ]
