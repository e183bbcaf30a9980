"""Spark helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reachline.functions.sql import quoted
from reachline.scratch import materialize, new_scratch_path, scratch_scope

# Computes the result columns, in order, for a chunk of texts.
ChunkFunction = Callable[[pa.Array], tuple]

# With this seed, XXH64 in Python matches Spark's xxhash64 of a string.
SPARK_HASH_SEED = 42

_CHUNK_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_texts(
    rows: DataFrame,
    schema: str,
    factory: Callable[[], ChunkFunction],
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the columns in ``schema``, computing them from ``text_col`` without a shuffle.

    ``factory`` is called once per task and returns the function to apply. That function receives whole texts in
    chunks of about 2 MB, which bounds its working memory. Null texts are passed as empty strings.
    """
    limit_arrow_batch_bytes(rows.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = factory()
        for batch in batches:
            for texts in iter_text_chunks(batch):
                results = zip(chunk_fn(texts), arrow_fields, strict=True)
                columns = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    result_col = arrow_udf(process_batches, result_schema)(col(text_col).cast("string"))
    # Wrapping the UDF in a generator (inline) stops Spark from evaluating it again for a filter on its output.
    return rows.select(
        *columns_except(rows, *result_schema.names), inline(array(result_col))
    )


def iter_text_chunks(
    texts: pa.Array, n_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in ``large_string`` chunks of about ``n_bytes``, replacing nulls with empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // n_bytes
    for start, end in pairwise(
        [*np.unique(chunk_ids, return_index=True)[1], len(texts)]
    ):
        yield texts[start:end]


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured. Spark's default 64 MB batch is held in several copies."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def columns_except(rows: DataFrame, *names: str) -> list[str]:
    """Return the columns whose lower-cased name is not in ``names``, quoted for use in SQL expressions."""
    return [quoted(column) for column in rows.columns if column.lower() not in names]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    while name in map(str.lower, rows.columns):
        name += "_"
    return name


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and immediately clean up the upstream shuffle files, which are no longer needed."""
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate scratch tables and shuffle files."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark), session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(compute(), path=path)


def ascii_lower(text_expr: str) -> str:
    """Return a SQL expression that lower-cases only A-Z."""
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def hash_fraction(key: str) -> str:
    """Return a SQL expression that hashes ``key`` uniformly into [0, 1), deterministically across task retries."""
    return f"pmod(xxhash64({key}), {1 << 48}) / {1 << 48}"


def validate_fraction(name: str, value: float) -> None:
    """Raise ``ValueError`` if a similarity, confidence or other fraction is outside (0, 1]."""
    if not 0 < value <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1, not {value}")
