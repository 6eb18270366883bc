"""Input loaders and output stores for the named queries.

``data_dir`` is a directory of input tables, or the root of a store written by the extract and clean
stages. Given a store, queries read the saved tables and skip the deduplication shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import cleaning
from wardlight.exports import ADMISSIONS, APPOINTMENTS, EXPORTS, ExportSchema
from wardlight.operators.frames import union_all
from wardlight.sources.deliveries import Deliveries
from wardlight.sources.scratch import create_temp_path
from wardlight.sources.store import TableStore
from wardlight.sources.tables import DELIVERY_TABLES, read_table

log = logging.getLogger(__name__)

OUTPUT_SETTING = "spark.wardlight.outputDir"


def output_store(spark: SparkSession) -> TableStore:
    """Return the store at ``spark.wardlight.outputDir``, or a new one in the shared directory if unset.

    When it is set, batch jobs overwrite their existing tables there and streams resume from them.
    """
    root = spark.conf.get(OUTPUT_SETTING, None) or create_temp_path(spark, "output")
    log.info("Saving tables under %s", root)
    return TableStore(spark, root)


def output_store_for(tables: Sequence[DataFrame], label: str) -> TableStore:
    """Return a store within :func:`output_store`, keyed by ``label`` and the input files' paths, sizes and mtimes."""
    spark = tables[0].sparkSession
    if spark.conf.get(OUTPUT_SETTING, None):
        hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
        file_hashes = union_all(
            table.selectExpr(hash_expr) for table in tables
        ).distinct()
        label += (
            "-" + file_hashes.selectExpr("hex(coalesce(bit_xor(file), 0))").first()[0]
        )
    return output_store(spark).within(label)


def raw(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Load a dataset's raw snapshot, falling back to its input table."""
    store = TableStore(spark, data_dir)
    name = f"raw_{dataset}"
    return (
        store.load(name) if store.exists(name) else read_table(spark, data_dir, dataset)
    )


def clean(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Load a dataset's clean table if saved; otherwise compute it on the fly from only the required columns."""
    store = TableStore(spark, data_dir)
    name = f"clean_{dataset}"
    return (
        store.load(name)
        if store.exists(name)
        else cleaning.CLEANERS[dataset](raw(spark, data_dir, dataset))
    )


def appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean appointments table."""
    return clean(spark, data_dir, APPOINTMENTS.name)


def admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean admissions table."""
    return clean(spark, data_dir, ADMISSIONS.name)


def raw_layer(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return both raw tables, keyed by dataset name."""
    return {export.name: raw(spark, data_dir, export.name) for export in EXPORTS}


def clean_layer(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return both clean tables, keyed by dataset name."""
    return {export.name: clean(spark, data_dir, export.name) for export in EXPORTS}


def typed_layer(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return both exports typed but not deduplicated, for queries unaffected by duplicates."""
    return {
        APPOINTMENTS.name: cleaning.parse_appointments(
            raw(spark, data_dir, APPOINTMENTS.name)
        ),
        ADMISSIONS.name: cleaning.parse_admissions(
            raw(spark, data_dir, ADMISSIONS.name)
        ),
    }


def deliveries(spark: SparkSession, data_dir: str, export: ExportSchema) -> Deliveries:
    """Load the delivered CSV files for one export."""
    return Deliveries.from_table(
        read_table(spark, data_dir, DELIVERY_TABLES[export]), export
    )


def all_deliveries(spark: SparkSession, data_dir: str) -> list[Deliveries]:
    """Load the delivered CSV files for both exports."""
    return [deliveries(spark, data_dir, export) for export in EXPORTS]
