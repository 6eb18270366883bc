"""Validate clean records and quarantine those that violate any rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size, when

from wardlight.analytics.validation import with_rule_violations
from wardlight.sources.store import TableStore


def validate(
    store: TableStore, dataset: str, clean_df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Write each row to either ``valid_<dataset>`` or ``quarantined_<dataset>``, and return the latter.

    Quarantined rows keep all their columns, plus a ``broken_rules`` array listing the violated rules.
    """
    valid_table = f"valid_{dataset}"
    quarantine_table = f"quarantined_{dataset}"
    checked_df = with_rule_violations(clean_df, rules)
    destination = when(size("broken_rules") == 0, valid_table).otherwise(
        quarantine_table
    )
    return store.save_divided(
        checked_df,
        destination,
        {valid_table: clean_df.columns, quarantine_table: checked_df.columns},
    )[quarantine_table]
