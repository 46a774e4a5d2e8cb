"""Staging and checkpointing of intermediate results on shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_staging_dirs: ContextVar[list[str]] = ContextVar("staged_folders")


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session gets one made for it."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="waxtally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique scratch path for intermediate results, which an enclosing `temporary_stages` cleans up."""
    path = new_scratch_path(spark, "stage")
    _staging_dirs.get([]).append(path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage, for iterative jobs and results with several consumers."""
    get_scratch_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _staging_dirs.get([]).append(
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed


def stage(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which allows pruning on read and gives accurate size statistics."""
    path = new_staging_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staged data and checkpoints created in the block. They must not be read afterwards."""
    created_dirs: list[str] = []
    token = _staging_dirs.set(created_dirs)
    try:
        yield
    finally:
        _staging_dirs.reset(token)
        for directory in created_dirs:
            path = spark._jvm.org.apache.hadoop.fs.Path(directory)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stage_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage a DataFrame and return it with the aggregate metrics observed during the write."""
    rows, observation = observe_metrics(rows, **metrics)
    return stage(rows), observation.get


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with the aggregate metrics observed during the checkpoint."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` that collects aggregate metrics during the first action, avoiding a second pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )
