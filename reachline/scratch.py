"""Intermediate tables in the cluster's shared checkpoint folder.

Reused results are written to Parquet and read back. Unlike cached data, they survive executor loss, and
downstream steps benefit from column pruning and accurate size statistics for query planning.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reachline.errors import ConfigurationError
from reachline.files import FileSystem

_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to the system temp folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subfolder, which is deleted when the application exits."""
    with _application_folders_lock:
        checkpoint_folder = _get_checkpoint_folder(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_folder)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = (
                FileSystem(spark, checkpoint_folder)
                .temporary_folder(checkpoint_folder)
                .path
            )
        return _application_folders[cache_key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, so jobs and streams do not accumulate them."""
    parent = get_application_folder(spark)
    folder = FileSystem(spark, parent).temporary_folder(parent)
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_scope_folder.get() or get_application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, path: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given or its own session otherwise.

    To make the table outlive a scope, pass a ``path`` obtained from ``new_scratch_path`` before entering it.
    """
    spark = spark or df.sparkSession
    path = path or new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count. Counting reads only the Parquet footers."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()
