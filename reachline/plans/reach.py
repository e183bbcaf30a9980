"""Daily sketches for estimating reach over any period without rescanning the attempts."""

from pyspark.sql import DataFrame, SparkSession

from reachline.operators.sketches import daily_reach_sketches
from reachline.rules import DEFAULT_RULES, Rules
from reachline.storage.tables import KeyedTable

_SKETCHES_SCHEMA = "attempt_day date, n_attempts bigint, customers binary, phones binary, reached_customers binary"


def reach_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the reach sketch table in ``folder``, keyed by day."""
    return KeyedTable(spark, folder, _SKETCHES_SCHEMA, ["attempt_day"])


def store_daily_reach(
    attempts: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert the daily sketches of ``attempts``, which must cover complete days, and return all stored days."""
    table = reach_table(attempts.sparkSession, folder)
    table.merge(daily_reach_sketches(attempts, rules))
    return table.read()
