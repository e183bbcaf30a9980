"""Base class for streaming jobs: file source, checkpointing and handling of replayed batches."""

import posixpath
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reachline.errors import ConfigurationError
from reachline.files import FileSystem, escape_glob
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import scratch_scope
from reachline.sources.feeds import NEW_ATTEMPTS_FEED

_MAX_BATCH_BYTES = 64 << 30

# State is never evicted, so it must be stored on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_state_defaults_lock = threading.Lock()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a query starts."""
    with _state_defaults_lock:
        unset_keys = [
            key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``.

    After a restart, Spark replays the last micro-batch with the same id. Tables record the batch id with each commit,
    so ``store`` can detect replays and provide exactly-once semantics.
    """

    feed = NEW_ATTEMPTS_FEED
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def transform(self, raw: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the raw input."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``transform``'s output to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def read_files(self, path: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet file or landing directory as this job's input stream."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", _MAX_BATCH_BYTES)
        fs = FileSystem(self.spark, path)
        if fs.exists(path) and not fs.is_folder(path):
            # The file source requires a directory or a glob, so pass a single file as a glob that matches only it.
            parent, name = posixpath.split(escape_glob(path))
            path = posixpath.join(parent, f"{{{name}}}")
        # By default the source ignores files that are a week older than the newest one.
        return self.feed.read_stream(reader.option("maxFileAge", "36500d"), path)

    def start(self, raw: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as ``"1 minute"``.

        By default, process all available input and then stop.
        """

        def store_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch, batch_id)

        fs = FileSystem(self.spark, self.folder)
        checkpoint = f"{self.folder}/checkpoint"
        marker = f"{self.folder}/_HAS_RUN"
        has_run = fs.exists(marker)
        if has_run and not fs.exists(checkpoint):
            # Batch ids would reset, and the tables would mistake new batches for replays.
            raise ConfigurationError(
                f"{checkpoint} is gone; start the job in a new folder"
            )

        writer = (
            self.transform(raw)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(store_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _state_defaults(self.spark):
            query = writer.option("checkpointLocation", checkpoint).start()
        if not has_run:
            fs.create(marker)
        return query

    def catch_up(self, path: str, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(self.read_files(path, files_per_batch)).awaitTermination()
        return self.result()
