"""Tests for the physical plan properties that the library relies on to scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit

from tests.support import create_df, get_fixture_tables_dir, settings
from wardlight.analytics.cleaning import parse_appointments
from wardlight.models.features import NUMERIC_FEATURES
from wardlight.models.no_show import NoShowModel
from wardlight.operators.joins import BROADCAST_LIMIT_SETTING
from wardlight.operators.skew import Salting
from wardlight.plans import catalog, inputs
from wardlight.sources.tables import read_table_stream

QUERIES = catalog.named_queries()

# Queries that should scan their single input table only once.
SINGLE_SCAN_QUERIES = (
    "kpi_admission_volume",
    "kpi_no_show_rate",
    "lead_time_auc",
    "lead_time_roc_curve",
    "los_by_age_band",
    "los_by_outcome",
    "stay_episodes",
    "waiting_histogram",
    "waiting_threshold_metrics",
    "ward_occupancy_backtest",
)

# Queries with sorts or joins whose row counts grow with the input size.
SORT_OR_JOIN_QUERIES = (
    "discharge_follow_up",
    "fact_appointments",
    "forecast_window_selection",
    "los_density",
    "merge_fact_appointments",
    "no_show_by_cohort",
    "no_show_roc_curve",
    "patient_no_show_history",
    "readmissions_30_days",
    "report_change_audit",
    "sample_appointments",
    "star_join_events",
)


def plan_of(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def capture_query_plans(spark, query_name: str) -> str:
    """Run a query and return the plans of its intermediate writes and the executed plan of its result."""
    with patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as writer_spy:
        result = QUERIES[query_name](spark, get_fixture_tables_dir("sf0.001"))
    result.collect()
    return "\n".join(
        map(plan_of, [*(call.args[1] for call in writer_spy.call_args_list), result])
    )


def test_dim_patient_applies_partial_window_group_limit_before_shuffle(spark):
    nodes_top_down = re.findall(
        r"Exchange|WindowGroupLimit(?=.*Partial)",
        capture_query_plans(spark, "dim_patient"),
    )
    assert nodes_top_down == ["Exchange", "WindowGroupLimit"]


def test_scan_prunes_unused_columns(spark):
    [scan_output] = re.findall(
        r"FileScan parquet \[(.*?)\]", capture_query_plans(spark, "waiting_histogram")
    )
    columns = {column.partition("#")[0] for column in scan_output.split(",")}
    assert columns == {
        "row_ord",
        "patientid",
        "appointmentid",
        "scheduledday",
        "appointmentday",
        "no_show",
    }


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_input_is_scanned_once_and_filters_do_not_reparse_dates(spark, name):
    plan = capture_query_plans(spark, name)
    assert plan.count("FileScan") == 1
    assert not re.search(
        r"Filter .*RLIKE\((d_o_a|d_o_d|scheduledday|appointmentday)#", plan
    )


@pytest.mark.parametrize("name", SORT_OR_JOIN_QUERIES)
def test_plan_avoids_cross_joins_single_partition_sorts_and_python_udfs(spark, name):
    plan = capture_query_plans(spark, name)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    # Unpartitioned windows are only allowed over calendar dates or blocks of values.
    assert set(re.findall(r"windowspecdefinition\((\w+)#\w+ (?:ASC|DESC)", plan)) <= {
        "date",
        "_block",
    }


def find_keyed_table_shuffles(plan: str) -> list[str]:
    """Return the Exchange nodes above a keyed table scan with no join in between."""
    shuffles, ancestors = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [(level, node) for level, node in ancestors if level < depth]
        if re.search(r"FileScan.*\b_key#", line):
            joins_and_exchanges = [
                node for _, node in ancestors if re.search("Join|Exchange", node)
            ]
            shuffles += [
                node for node in joins_and_exchanges[-1:] if "Exchange" in node
            ]
        ancestors.append((depth, line))
    return shuffles


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["merge_fact_appointments", "upsert_dim_patient", "restate_daily_census"]
)
def test_merge_and_read_do_not_shuffle_bucketed_table_when_broadcast_is_disabled(
    spark, name
):
    plan = capture_query_plans(spark, name)
    assert "Bucketed: true" in plan and "BroadcastHashJoin [_key" not in plan
    assert find_keyed_table_shuffles(plan) == []
    if name == "restate_daily_census":
        [scan] = re.findall(r"FileScan.*Bucketed: true.*", plan)
        assert "PushedFilters: [In(month" in scan and "remarks" not in scan


def test_delivery_content_is_scanned_once(spark, odd_data):
    assert [
        plan_of(delivery.parsed()).count("FileScan")
        for delivery in inputs.all_deliveries(spark, odd_data)
    ] == [1, 1]


def test_stream_scoring_salts_large_category_join_and_broadcasts_small_category(
    spark, odd_data
):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "200"}):
        train_df = create_df(
            spark,
            gender=["F"] * 20,
            neighbourhood=[*"abcdefghij"] * 2,
            no_show_flag=[0] * 10 + [1] * 10,
        )
        model = NoShowModel.fit(
            train_df.withColumns(dict.fromkeys(NUMERIC_FEATURES, lit(0.0)))
        )
    scored_df = model.score(
        parse_appointments(read_table_stream(spark, odd_data, "appointments"))
    )
    joins = re.findall(
        r"Join LeftOuter.*",
        plan_of(scored_df, "extended").partition("== Optimized Logical Plan ==")[2],
    )
    neighbourhood_join, gender_join = joins[:2]
    assert (
        "_salt" in neighbourhood_join
        and "gender_feature" in gender_join
        and "strategy=broadcast" in gender_join
    )


def test_salting_detects_more_than_1000_hot_keys(spark):
    df = spark.range(0, 15_000_000, 1, 8).selectExpr("id % 1500 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        salting = Salting.measure(df, "key")
    assert spark.range(2000).toDF("key").where(salting.is_hot).count() == 1500


def test_parse_clean_and_score_codegen_stays_under_jit_method_size_limit(
    spark, odd_data
):
    model = NoShowModel.fit(inputs.appointments(spark, odd_data))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parsed_dfs = [
            delivery.parsed() for delivery in inputs.all_deliveries(spark, odd_data)
        ]
        scored_df = model.score(
            inputs.typed_layer(spark, odd_data)["appointments"]
        ).select("patientid", "probability")
        for df in (
            *parsed_dfs,
            *inputs.clean_layer(spark, odd_data).values(),
            scored_df,
        ):
            assert (
                max(
                    map(
                        int,
                        re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")),
                    )
                )
                < 8000
            )
