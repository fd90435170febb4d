"""Intermediate tables in the cluster's shared checkpoint directory.

A table used by several steps is materialized once as Parquet. This truncates the lineage, survives
executor loss, lets each reader prune columns, and gives the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from moorline.sources.files import ManagedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_scope_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    If none is configured, a local session falls back to a temporary directory; others raise.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moorline-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing :func:`scratch_scope` or application ends."""
    folder = _scope_folder.get() or _application_folder(spark)
    return f"{folder.path}/{label}-{uuid.uuid4().hex[:12]}"


class ScratchTable:
    """A temporary Parquet table at a new :func:`scratch_path`."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._path = scratch_path(spark, label)

    def append(self, df: DataFrame) -> DataFrame:
        """Eagerly append ``df`` and return a scan of all rows written so far."""
        df.write.parquet(self._path, mode="append")
        return df.sparkSession.read.schema(df.schema).parquet(self._path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a scan of it."""
    return ScratchTable(df.sparkSession, label).append(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block. Required for each micro-batch."""
    folder = _new_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _application_folder(spark: SparkSession) -> ManagedFolder:
    cache_key = (spark.sparkContext.applicationId, shared_root(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = _new_folder(spark)
    return _application_folders[cache_key]


def _new_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(
        spark, f"{shared_root(spark).rstrip('/')}/moorline-{uuid.uuid4().hex}"
    )
