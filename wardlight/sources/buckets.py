"""Read and write bucketed Parquet, so that joins and windows on the bucket column avoid a shuffle.

Spark keeps bucketing metadata only in its catalog, so the directories are registered as external
tables. Dropping an external table never deletes its files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardlight.sources.formats import HIGH_COMPRESSION_CODEC

BUCKET_KEY = "_key"

_PARTITION_COLUMN = "part_of_table"


def _short_hash(text: str) -> str:
    return f"h{hashlib.sha256(text.encode()).hexdigest()[:24]}"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_buckets(
    df: DataFrame,
    path: str,
    num_buckets: int,
    sort_by: Sequence[str] = (),
    shuffle: bool = True,
) -> None:
    """Write ``df`` to a new directory, one file per bucket of ``BUCKET_KEY``. ``path`` must be absolute.

    If ``shuffle`` is false, each task writes a separate file for every bucket present in its partition.
    """
    table_name = f"wardlight_{uuid.uuid4().hex}"
    output_df = df.repartition(num_buckets, BUCKET_KEY) if shuffle else df
    writer = output_df.write.bucketBy(num_buckets, BUCKET_KEY).sortBy(
        *sort_by, BUCKET_KEY
    )
    writer.saveAsTable(
        table_name, format="parquet", path=path, compression=HIGH_COMPRESSION_CODEC
    )
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def read_buckets(
    spark: SparkSession, paths: Sequence[str], schema: StructType, num_buckets: int
) -> DataFrame:
    """Read :func:`write_buckets` directories as partitions of one table. All must have ``num_buckets`` buckets."""
    table_name = f"wardlight_{_short_hash(paths[0] + schema.json())}"
    partitions = {_short_hash(path): path for path in paths}
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}, {_PARTITION_COLUMN} string) USING parquet "
        f"PARTITIONED BY ({_PARTITION_COLUMN}) CLUSTERED BY ({BUCKET_KEY}) INTO {num_buckets} BUCKETS LOCATION {_sql_literal(paths[0])}"
    )
    partition_specs = " ".join(
        f"PARTITION ({_PARTITION_COLUMN} = '{value}') LOCATION {_sql_literal(path)}"
        for value, path in partitions.items()
    )
    spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
    return (
        spark.table(table_name)
        .where(col(_PARTITION_COLUMN).isin(*partitions))
        .drop(_PARTITION_COLUMN)
    )
