"""Materialize and cache intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wardlight.sources.filesystem import Location

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. A cluster must name its own.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="wardlight-")


def create_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/wardlight-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly evaluate ``df`` once by writing it to Parquet in the shared directory, and read it back.

    This truncates the lineage like ``checkpoint()``. Unlike a checkpoint, it supports column
    pruning and gives the planner accurate size statistics. The files are deleted when the
    enclosing :func:`scratch_scope` exits, or on application exit if there is no such scope.

    Args:
        compression: The Parquet codec. Defaults to the session's codec.
    """
    spark = df.sparkSession
    scratch_dir = _scope_folder.get()
    if scratch_dir is None:
        scratch_dir = create_temp_path(spark, "scratch")
        Location(spark, scratch_dir).create_folder_until_exit()
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the files written by :func:`materialize` within this context when it exits.

    Used by jobs that save all their results, so that a stream does not accumulate scratch files.
    """
    scratch_dir = create_temp_path(spark, "scratch")
    with Location(spark, scratch_dir).temporary_folder():
        token = _scope_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
