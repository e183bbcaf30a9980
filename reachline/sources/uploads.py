"""Read a folder of uploads as a DataFrame with one row per file."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reachline.files import escape_glob


def list_files(
    spark: SparkSession, location: str, extension: str | None = None
) -> DataFrame:
    """Recursively list the files at a location, optionally filtered by a case-insensitive extension.

    Files are opened only when ``content`` is selected, not for ``path``, ``length`` or ``modificationTime``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if extension:
        extension_glob = "".join(
            f"[{letter.lower()}{letter.upper()}]" for letter in extension
        )
        reader = reader.option("pathGlobFilter", f"*.{extension_glob}")
    return reader.load(location)


def open_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Load the given paths without glob expansion, with the same schema as ``list_files``."""
    return spark.read.format("binaryFile").load([escape_glob(path) for path in paths])


def to_uploads(files: DataFrame) -> DataFrame:
    """Return the ``upload_id``, ``file_name``, ``content`` and ``n_bytes`` of each file.

    The ID hashes path and content, so it is stable for an unchanged file and changes when the content is replaced.
    """
    return files.selectExpr(
        "xxhash64(path, content) AS upload_id",
        "path AS file_name",
        "content",
        "length AS n_bytes",
    )
