"""Intermediate tables stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from closebook.filesystem import SharedPath

_PREFIX = "closebook"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_session_folder(spark: SparkSession) -> str:
    """Create an empty folder that exists for the lifetime of the Spark application."""
    return str(SharedPath(spark, _get_scratch_root(spark)).new_session_folder(_PREFIX))


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new, empty folder scoped to the enclosing `scratch_scope`, or otherwise to the Spark application."""
    scope_folder = _scope.get()
    return (
        f"{scope_folder}/{uuid.uuid4().hex}"
        if scope_folder
        else create_session_folder(spark)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they do not accumulate in a long-running job."""
    with SharedPath(spark, _get_scratch_root(spark)).new_temporary_folder(
        _PREFIX
    ) as folder:
        token = _scope.set(str(folder))
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives the planner the actual
    data size, which it uses to choose between a broadcast and a shuffle.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, int | float | None]:
    """Materialize the DataFrame and return it with an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("value")))
    return materialized, observation.get["value"]
