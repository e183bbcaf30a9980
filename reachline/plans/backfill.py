"""Backfill point-in-time history features for past dates."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import HISTORY_FEATURES
from reachline.operators.joins import union_by_name
from reachline.operators.totals import build_history_features_by_day
from reachline.rules import DEFAULT_RULES, Rules
from reachline.session import create_small_df, small_tasks
from reachline.storage.versions import VersionedFolder

log = logging.getLogger(__name__)

_SCHEMA = "as_of date, customer_id bigint, phone string, " + ", ".join(
    f"{name} {'double' if name.startswith('ratio') else 'bigint'}"
    for name in HISTORY_FEATURES
)


class FeatureBackfill:
    """A feature table partitioned by day. Each version holds one batch, and each day is read from its latest version."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self._spark = spark
        self._folder = VersionedFolder(spark, folder)
        self._rules = rules

    def build(
        self,
        attempts: DataFrame,
        days: Sequence[date],
        rebuild: bool = False,
        days_per_batch: int = 12,
    ) -> list[date]:
        """Build the missing partitions for ``days``, or all of them if ``rebuild`` is set, and return the days built.

        Each batch scans the history once and is published separately, so an interruption loses at most one batch.
        """
        days_to_build = sorted(
            day
            for day in set(days)
            if rebuild or day.isoformat() not in self._versions_by_day()
        )
        for start in range(0, len(days_to_build), days_per_batch):
            batch = days_to_build[start : start + days_per_batch]
            batch_keys = [day.isoformat() for day in batch]
            retained_versions = {
                day: number
                for day, number in self._versions_by_day().items()
                if day not in batch_keys
            }
            features = build_history_features_by_day(attempts, batch, self._rules)
            with small_tasks(attempts), self._folder.publish(
                builds_on=set(retained_versions.values())
            ) as version:
                features.write.mode("append").partitionBy("as_of").parquet(version.path)
                version.info["days"] = retained_versions | dict.fromkeys(
                    batch_keys, version.number
                )
            log.info(
                "built the features of %s to %s in %s",
                batch[0],
                batch[-1],
                version.path,
            )
        return days_to_build

    def read(self) -> DataFrame:
        """Read the features for all backfilled days. Days with no rows have no partition directory."""
        day_versions = self._versions_by_day()
        dfs = [create_small_df(self._spark, _SCHEMA)]
        for version in map(self._folder.version, sorted(set(day_versions.values()))):
            partition_paths = (
                f"{version.path}/as_of={day}"
                for day, number in day_versions.items()
                if number == version.number
            )
            if existing_paths := list(
                filter(self._folder.files.exists, partition_paths)
            ):
                dfs.append(
                    self._spark.read.schema(_SCHEMA)
                    .option("basePath", version.path)
                    .parquet(*existing_paths)
                )
        return union_by_name(*dfs)

    def _versions_by_day(self) -> dict[str, int]:
        latest = self._folder.latest()
        return latest.info["days"] if latest else {}
