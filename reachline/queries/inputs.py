"""Queries that load, clean and validate the inputs."""

from pyspark.sql import DataFrame, SparkSession

from reachline.operators import cleaning, masters, profiles, quality
from reachline.plans import extract, ingest, preflight, repair
from reachline.queries.folder import EXTRACT_CLOCK, FEED_CLOCK, DataFolder
from reachline.scratch import new_scratch_path
from reachline.session import run_concurrently
from reachline.sources import attempt_files
from reachline.storage.exports import read_snapshot
from reachline.storage.versions import VersionedFolder


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last six months of attempts as the history snapshot, and read it back."""
    source = DataFolder(spark, data_dir).path("attempts")
    snapshot = extract.refresh_history(
        spark, source, new_scratch_path(spark, "history"), EXTRACT_CLOCK
    )
    return read_snapshot(spark, snapshot.path)


def retained_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the snapshot twice, a week apart, with a retention of one version, and list the remaining snapshots."""
    target = VersionedFolder(spark, new_scratch_path(spark, "history"), keep=1)
    for as_of in (EXTRACT_CLOCK, FEED_CLOCK):
        extract.refresh_history(
            spark, DataFolder(spark, data_dir).path("attempts"), target, as_of
        )
    return extract.list_snapshots(spark, target.root)


def check_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input exists and is intact, along with its missing columns and row counts."""
    return preflight.check_inputs(spark, DataFolder(spark, data_dir).paths()).drop(
        "source", "problem"
    )


def ingest_attempt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded CSV files with differing schemas into one clean table of attempts."""
    files = DataFolder(spark, data_dir).table("attempt_files")
    return ingest.ingest_attempt_files(
        spark, files, new_scratch_path(spark, "uploads")
    ).read("attempts")


def check_attempt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded CSV file is usable for ranking and training, and how much of it loads."""
    parsed = attempt_files.parse_attempt_files(
        DataFolder(spark, data_dir).table("attempt_files")
    )
    return attempt_files.summarize_file_checks(parsed).drop("file_name")


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load master data and blacklist spreadsheets into one typed table."""
    files = DataFolder(spark, data_dir).table("workbooks")
    return ingest.ingest_workbooks(
        spark, files, new_scratch_path(spark, "deliveries")
    ).read("entries")


def clean_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the customer ID, phone, timestamp and result codes of every attempt."""
    return DataFolder(spark, data_dir).attempts()


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each combination of result codes is classified, exposing codes that match no rule."""
    return quality.summarize_outcome_codes(DataFolder(spark, data_dir).attempts())


def dedupe_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate attempts using the same rule as training."""
    return cleaning.deduplicate_attempts(
        cleaning.normalize_for_dedup(DataFolder(spark, data_dir).raw_attempts())
    )


def recover_unidentified_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute attempts without a usable ID to their phone's sole holder, and return the repaired history."""
    paths = DataFolder(spark, data_dir).paths()
    repaired = repair.recover_unidentified_attempts(
        spark, paths, new_scratch_path(spark, "history")
    )
    return cleaning.clean_attempts(
        repaired.attempts, keep=["id_source", "changes_rules"]
    )


def validate_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every known pair against the numbering rules, with a reason for each failure."""
    return quality.with_phone_validity(
        profiles.known_pairs(DataFolder(spark, data_dir).portfolio(blacklist=False))
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input's rows with unknown IDs, invalid phones or unparseable dates."""
    data = DataFolder(spark, data_dir)
    names = ("attempts", "line_status", "activations", "blacklist", "attempt_sample")
    tables = run_concurrently(
        spark, *(lambda name=name: data.table(name) for name in names)
    )
    return quality.summarize_input_quality(dict(zip(names, tables)))


def master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with conflicting master records, which cause duplicate training rows and IVR slots."""
    data = DataFolder(spark, data_dir)
    return masters.find_master_conflicts(data.line_status(), data.activations())
