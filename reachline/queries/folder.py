"""The standard data folder layout and the fixed reference dates used by the built-in queries."""

import hashlib
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import RAW_ATTEMPT_COLUMNS
from reachline.files import FileSystem
from reachline.operators.cleaning import clean_attempts
from reachline.operators.profiles import Portfolio
from reachline.operators.training import TrainingInputs
from reachline.plans.extract import filter_recent_attempts
from reachline.plans.history import StoredHistory
from reachline.plans.train import train_contact_model
from reachline.scratch import get_application_folder
from reachline.sources import inputs
from reachline.storage.versions import VersionedFolder

EXTRACT_CLOCK = datetime(2026, 3, 10, 12)
FEED_CLOCK = datetime(2026, 3, 17, 12)
BACKTEST_CUTOFF = datetime(2026, 2, 1)
RELEASE_TEST_START = datetime(2026, 3, 1)
BACKFILL_DAYS = (
    *(date(2025, month, 1) for month in (10, 11, 12)),
    *(date(2026, month, 1) for month in (1, 2, 3)),
)


class DataFolder:
    """A folder with one Parquet file or folder per table.

    The tables are ``attempts``, ``attempt_sample``, ``attempt_feed``, ``line_status``, ``activations``,
    ``blacklist``, ``status_updates``, ``attempt_files`` and ``workbooks``. A query reads only those it needs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def paths(self, history: bool = True, blacklist: bool = True) -> inputs.InputPaths:
        """Return the input paths for the main jobs, optionally omitting the history or the blacklist."""
        return inputs.InputPaths(
            line_status=self.path("line_status"),
            activations=self.path("activations"),
            blacklist=self.path("blacklist") if blacklist else None,
            history=self.path("attempts") if history else None,
            sample=self.path("attempt_sample"),
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw_attempts(self) -> DataFrame:
        return inputs.read_attempts(self.spark, self.path("attempts")).selectExpr(
            "attempt_id", *RAW_ATTEMPT_COLUMNS
        )

    def attempts(self) -> DataFrame:
        return clean_attempts(inputs.read_attempts(self.spark, self.path("attempts")))

    def extracted_history(self, folder: str) -> StoredHistory:
        """Create a stored history in ``folder`` and load the recent attempts as of ``EXTRACT_CLOCK``."""
        history = StoredHistory(self.spark, folder)
        history.load(filter_recent_attempts(self.table("attempts"), EXTRACT_CLOCK))
        return history

    def feed(self) -> DataFrame:
        return inputs.read_feed(self.spark, self.path("attempt_feed"))

    def status_updates(self) -> DataFrame:
        return inputs.read_status_updates(self.spark, self.path("status_updates"))

    def line_status(self) -> DataFrame:
        return inputs.read_line_status(self.spark, self.path("line_status"))

    def activations(self) -> DataFrame:
        return inputs.read_activations(self.spark, self.path("activations"))

    def blacklist(self) -> DataFrame:
        return inputs.read_blacklist(self.spark, self.path("blacklist"))

    def portfolio(self, history: bool = True, blacklist: bool = True) -> Portfolio:
        return inputs.read_portfolio(
            self.spark, self.paths(history, blacklist), needs_blacklist=blacklist
        )

    def training_inputs(self) -> TrainingInputs:
        return inputs.read_training_inputs(self.spark, self.paths())

    def model_folder(self) -> str:
        """Return this application's model cache folder, keyed by a fingerprint of the training tables."""
        fs = FileSystem(self.spark, self._data_dir)
        table_paths = map(
            self.path, ("attempt_sample", "line_status", "activations", "blacklist")
        )
        cache_key = repr([(path, fs.fingerprint(path)) for path in table_paths])
        return f"{get_application_folder(self.spark)}/model-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"

    def trained_model(self) -> str:
        """Return ``model_folder``, training the forest first if none has been saved there yet."""
        folder = self.model_folder()
        if VersionedFolder(self.spark, folder).latest() is None:
            train_contact_model(self.spark, self.paths(), folder)
        return folder
