"""SparkSession builders and utilities."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site costs about ten JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share their cleaning stages. Caching the generated code also keeps it JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_THROUGHPUT_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:InitialRAMPercentage=12"
)

# About a million attempts in Parquet, which expand roughly 20x in a task's hash table or sort buffer.
SMALL_TASK_BYTES = 16 << 20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MAX_INITIAL_PARTITIONS = 1 << 14
_small_task_ref_counts: Counter[SparkSession] = Counter()
_saved_task_settings: dict[SparkSession, dict[str, str | None]] = {}
_small_tasks_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster specified by ``spark-submit`` or Spark's configuration files."""
    return (
        SparkSession.builder.appName("reachline")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for inputs of up to tens of millions of rows."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": _THROUGHPUT_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int = 4
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets one action's final tasks overlap with another's first tasks. Worker threads inherit the job group,
    and all actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so the planner knows its size and reads need no Python worker."""
    spark_schema, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(spark_schema.names)
    }
    return spark.createDataFrame(
        pa.table(columns, to_arrow_schema(spark_schema)), spark_schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalesces small partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcast_size(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files for ``rows``. Non-file sources have unknown size and count as zero."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(
        relation.sizeInBytes()
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )


@contextmanager
def small_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily limit partition sizes so tasks that aggregate or sort these tables stay small at any input size.

    Spark sizes partitions by compressed bytes, so by default one task can hold gigabytes of attempts. This scales
    the task count with the input instead. Smaller partition sizes already configured on the session are preserved.
    Contexts may overlap; the last one to exit restores the original settings.
    """
    spark = tables[0].sparkSession
    n_partitions = min(
        4 * sum(map(scanned_bytes, tables)) // SMALL_TASK_BYTES, _MAX_INITIAL_PARTITIONS
    )
    sql_conf = spark._jsparkSession.sessionState().conf()
    with _small_tasks_lock:
        advisory_size = spark.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        advisory_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                advisory_size
            )
        )
        settings = {
            "spark.sql.files.maxPartitionBytes": min(
                sql_conf.filesMaxPartitionBytes(), SMALL_TASK_BYTES
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": min(
                advisory_bytes, SMALL_TASK_BYTES
            ),
            _INITIAL_PARTITIONS_KEY: max(get_shuffle_partitions(spark), n_partitions),
        }
        _saved_task_settings.setdefault(
            spark, {name: spark.conf.get(name, None) for name in settings}
        )
        _small_task_ref_counts[spark] += 1
        _configure(spark, settings)
    try:
        yield
    finally:
        with _small_tasks_lock:
            _small_task_ref_counts[spark] -= 1
            if not _small_task_ref_counts[spark]:
                del _small_task_ref_counts[spark]
                _configure(spark, _saved_task_settings.pop(spark))


def _configure(spark: SparkSession, settings: Mapping[str, str | int | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def repartition_full(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count.

    Spark sizes partitions by bytes, which gives too little parallelism for compute-heavy work on small inputs.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
