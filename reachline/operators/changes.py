"""Change data capture (CDC) operators for feeds with duplicate and out-of-order records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reachline.operators.joins import join_on
from reachline.operators.running import top_n_per_group


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the row with the highest ``change_id`` for each attempt."""
    return top_n_per_group(feed, ["attempt_id"], ["change_id DESC"], 1, "age").drop(
        "age"
    )


def filter_newer_changes(
    changes: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Keep changes whose ``version_cols`` are greater than those of the target row with the same key.

    A change is always kept if its key is missing from the target or has no version there.
    """
    version = f"struct({', '.join(version_cols)})"
    joined = join_on(
        changes, target.selectExpr(*keys, f"{version} AS stored_stamp"), keys, "left"
    )
    return joined.filter(f"stored_stamp IS NULL OR {version} > stored_stamp").drop(
        "stored_stamp"
    )


def diff_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows inserted or updated in ``after``, plus keys deleted since ``before``, flagged ``is_gone``."""
    values = f"struct({', '.join(name for name in after.columns if name not in keys)})"
    old = before.selectExpr(*keys, f"{values} AS old")
    new = after.selectExpr(*keys, f"{values} AS new")
    changed = join_on(new, old, keys, "full").filter("NOT (old <=> new)")
    return changed.selectExpr(*keys, "new.*", "new IS NULL AS is_gone")
