"""Tests that approximate queries match exact results within their documented error bounds."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tests.support import collect_sorted_rows, run_sql
from wardlight.plans import catalog

QUERIES = catalog.named_queries()


def collect_clean_rows(
    dataset: str, data_dir: str, *non_null_columns: str
) -> list[dict]:
    rows = run_sql(catalog.sql_for(f"clean_{dataset}"), data_dir).to_pylist()
    return [
        row for row in rows if all(row[name] is not None for name in non_null_columns)
    ]


def lead_seconds(appointment: dict) -> float:
    return (appointment["appointmentday"] - appointment["scheduledday"]).total_seconds()


def assert_quantiles(
    actual: list[tuple], groups: dict[tuple, list], probabilities: list[float]
) -> None:
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for first_key, second_key, count, *estimates in actual:
        values = np.array(groups[first_key, second_key])
        assert count == len(values)
        assert estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            assert (values < estimate).mean() <= probability + 0.01
            assert (values <= estimate).mean() >= probability - 0.01


def test_approx_los_quantiles_are_within_error_bounds(spark, data_dir):
    groups = defaultdict(list)
    for stay in collect_clean_rows("admissions", data_dir, "final_los"):
        if stay["final_los"] >= 0:
            groups["all", "all"].append(stay["final_los"])
            groups["ward", stay["ward"] or "Unknown"].append(stay["final_los"])
    assert_quantiles(
        collect_sorted_rows(QUERIES["approx_los_quantiles"](spark, data_dir)),
        groups,
        [0.25, 0.5, 0.75, 0.95],
    )
