"""Mutable Parquet tables that commit each write as a new version of a ``VersionedFolder``.

A write adds new directories and leaves existing ones untouched, so writes are atomic and reads are plain scans.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachline.errors import DamagedInputError
from reachline.files import get_scan_size_bytes
from reachline.operators.joins import join_on, split_by_keys
from reachline.session import (
    run_concurrently,
    scanned_bytes,
    create_small_df,
    small_tasks,
)
from reachline.storage.versions import Version, VersionedFolder, validate_scan_size

# Target bucket size for a keyed table. A bucket is the smallest unit that a merge rewrites.
BUCKET_BYTES_KEY = "spark.reachline.bucketBytes"
_DEFAULT_BUCKET_BYTES = 128 << 20
_MAX_BUCKETS = 1 << 16

# Skip the shuffle by bucket if the existing partitioning yields at least this many rows per file on average.
_MIN_FILE_ROWS = 50_000

# Parquet v2 uses delta encoding, which suits increasing ids and timestamps.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

RETAINED_VERSIONS = 8


class _StoredTable:
    def __init__(self, spark: SparkSession, root: str, keep: int | None, **layout):
        self._spark = spark
        self._folder = VersionedFolder(spark, root, keep)
        self._layout = layout

    def version(self) -> int:
        """Return the current version number, or 0 before the first write."""
        latest = self._folder.latest()
        return latest.number if latest else 0

    def notes(self) -> dict:
        """Return the writer's metadata from the latest commit, such as the micro-batch id."""
        latest = self._folder.latest()
        return latest.info["notes"] if latest else {}

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed and must be skipped if replayed after a restart."""
        return self.notes().get("batch_id", -1) >= batch_id

    def _scan(self, schema: str, paths: Sequence[str]) -> DataFrame:
        try:
            return self._spark.read.schema(schema).parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise DamagedInputError(
                f"{self._folder.root} has lost {error.getMessageParameters()['path']}"
            ) from error


class KeyedTable(_StoredTable):
    """A table with one row per key, partitioned into buckets. A merge rewrites only the affected buckets.

    Rows are bucketed by a hash of ``bucket_by``, an expression over the key columns that defaults to all of them.
    Choose one that co-locates keys that are updated together. The table is rebucketed when its buckets grow too large.
    Each instance retains the latest ``RETAINED_VERSIONS`` of the versions it writes.

    ``is_compact`` enables more compact encoding and compression, so each bucket holds more rows. Use it when merges
    affect most buckets anyway.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        bucket_by: str | None = None,
        is_compact: bool = False,
    ):
        self._write_options = _PARQUET_WRITE_OPTIONS if is_compact else {}
        self._schema = schema
        self._key = list(key)
        self._bucket_by = bucket_by or ", ".join(key)
        super().__init__(
            spark,
            root,
            RETAINED_VERSIONS,
            schema=schema,
            key=self._key,
            bucket_by=self._bucket_by,
        )
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.names

    def replace(self, rows: DataFrame, is_stored: bool = False, **notes) -> None:
        """Overwrite the table with ``rows``.

        Set ``is_stored`` if they come from a file scan with only row-wise transformations. The bucket count is then
        estimated up front from the input size, and the shuffle is skipped if the rows are already clustered by bucket.
        """
        latest = self._folder.latest()
        n_buckets = latest.info["n_buckets"] if latest else 1
        if is_stored:
            # Round up and leave headroom for derived columns, since too few buckets would force a full rewrite.
            n_buckets = max(
                n_buckets,
                min(self._n_buckets_for(2 * scanned_bytes(rows)) + 1, _MAX_BUCKETS),
            )
        rows = self._typed(rows.select(*self.columns))
        with small_tasks(rows), self._folder.publish(
            layout=self._layout, notes=notes
        ) as version:
            is_in_place = is_stored and self._lie_together(rows, n_buckets)
            self._write(
                self._bucketed(rows, n_buckets, is_in_place), version, n_buckets, {}, 0
            )
        self._spread_if_large(version)

    def merge(self, changes: DataFrame, delete_if: str = "false", **notes) -> DataFrame:
        """Upsert ``changes``, which must have one row per key, and delete the keys whose row matches ``delete_if``.

        The changes are computed once and saved as the version's change log. The returned DataFrame reads that log.
        """
        latest = self._folder.latest()
        prev_info = (
            latest.info if latest else {"n_buckets": 1, "buckets": {}, "n_bytes": 0}
        )
        with self._folder.publish(
            layout=self._layout, notes=notes, is_merge=True
        ) as version:
            with small_tasks(changes):
                changes.write.parquet(f"{version.path}/changes")
            changes = self._spark.read.schema(changes.schema).parquet(
                f"{version.path}/changes"
            )
            affected = self._buckets_of(changes, prev_info)
            existing = self._scan_buckets(prev_info, affected)
            upserts = self._typed(changes.filter(f"({delete_if}) IS NOT TRUE"))
            unaffected = {
                bucket: number
                for bucket, number in prev_info["buckets"].items()
                if bucket not in affected
            }
            with small_tasks(existing):
                rows = self._merged(
                    existing,
                    changes.select(*self._key),
                    upserts,
                    prev_info["n_buckets"],
                )
                self._write(
                    rows,
                    version,
                    prev_info["n_buckets"],
                    unaffected,
                    prev_info["n_bytes"] - get_scan_size_bytes(existing),
                )
        self._spread_if_large(version)
        return changes

    def read(
        self, lookup_keys: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Raise ``DamagedInputError`` if files are missing.

        ``lookup_keys`` contains key columns, including at least those in ``bucket_by``. If given, the result is
        filtered to those keys and the scan is pruned to their buckets.
        """
        snapshot = (
            self._folder.latest() if version is None else self._folder.version(version)
        )
        if snapshot is None:
            return create_small_df(self._spark, self._schema)
        info = snapshot.info
        if lookup_keys is None or info["n_buckets"] == 1:
            rows = validate_scan_size(
                self._scan_buckets(info, info["buckets"]),
                info["n_bytes"],
                self._folder.root,
            )
        else:
            rows = self._scan_buckets(info, self._buckets_of(lookup_keys, info))
        if lookup_keys is None:
            return rows
        candidates, _ = split_by_keys(rows, lookup_keys)
        return join_on(candidates, lookup_keys, lookup_keys.columns, "semi")

    def keys_merged_since(self, version: int) -> DataFrame:
        """Return the distinct keys upserted or deleted by merges after ``version``."""
        merges = [
            commit
            for commit in self._folder.versions_after(version)
            if commit.info.get("is_merge")
        ]
        return (
            self._scan(self._schema, [f"{merge.path}/changes" for merge in merges])
            .select(*self._key)
            .distinct()
        )

    def _typed(self, rows: DataFrame) -> DataFrame:
        """Select the table columns present in ``rows`` and cast them to the schema, since hashes are type-sensitive."""
        fields = (field for field in self._fields if field.name in rows.columns)
        return rows.selectExpr(
            *(
                f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in fields
            )
        )

    def _bucket(self, n_buckets: int) -> str:
        return f"{f'pmod(xxhash64({self._bucket_by}), {n_buckets})' if n_buckets > 1 else 0} AS bucket"

    def _buckets_of(self, keys: DataFrame, info: dict) -> set[str]:
        """Return the existing buckets that may contain these keys."""
        if info["n_buckets"] == 1:
            return set(info["buckets"])
        bucket_ids = (
            self._typed(keys)
            .selectExpr(self._bucket(info["n_buckets"]))
            .distinct()
            .collect()
        )
        return {f"bucket={bucket_id}" for (bucket_id,) in bucket_ids} & info[
            "buckets"
        ].keys()

    def _scan_buckets(self, info: dict, buckets: Collection[str]) -> DataFrame:
        paths = [
            f"{self._folder.path(info['buckets'][bucket])}/rows/{bucket}"
            for bucket in sorted(buckets)
        ]
        return self._scan(self._schema, paths)

    def _lie_together(self, scan: DataFrame, n_buckets: int) -> bool:
        """Return whether writing without a shuffle would produce large enough files. Scans only the key columns."""
        if n_buckets == 1:
            return True
        by_file = scan.selectExpr(
            "spark_partition_id() AS task", self._bucket(n_buckets)
        ).groupBy("task", "bucket")
        return (
            by_file.count()
            .selectExpr(f"avg(count) >= {_MIN_FILE_ROWS} IS TRUE")
            .first()[0]
        )

    def _bucketed(
        self, rows: DataFrame, n_buckets: int, is_in_place: bool = False
    ) -> DataFrame:
        bucketed = rows.selectExpr("*", self._bucket(n_buckets))
        # Rebalancing keeps the file count per bucket low while splitting skewed buckets across tasks.
        return (
            bucketed
            if is_in_place or n_buckets == 1
            else bucketed.hint("rebalance", "bucket")
        )

    def _merged(
        self, existing: DataFrame, keys: DataFrame, upserts: DataFrame, n_buckets: int
    ) -> DataFrame:
        """Remove ``keys`` from ``existing``, union the result with ``upserts`` and add the bucket column.

        Most unchanged rows are rewritten without a shuffle. Once merges have left too many small files, all rows are
        shuffled to compact them.
        """
        candidates, unchanged = split_by_keys(existing, keys)
        unmatched = join_on(candidates, keys, self._key, "anti")
        passthrough, to_shuffle = (
            (unmatched, upserts)
            if unchanged is None
            else (unchanged, unmatched.union(upserts))
        )
        if not self._lie_together(existing, n_buckets):
            return self._bucketed(passthrough.union(to_shuffle), n_buckets)
        return self._bucketed(passthrough, n_buckets, is_in_place=True).union(
            self._bucketed(to_shuffle, n_buckets)
        )

    def _write(
        self,
        bucketed: DataFrame,
        version: Version,
        n_buckets: int,
        reused: dict,
        reused_bytes: int,
    ) -> None:
        """Write whole buckets and record which version stores each written or ``reused`` bucket."""
        bucketed.write.options(**self._write_options).partitionBy("bucket").parquet(
            f"{version.path}/rows"
        )
        written = [
            name
            for name in self._folder.files.names(f"{version.path}/rows")
            if name.startswith("bucket=")
        ]
        version.build_on(reused.values())
        version.info.update(
            n_buckets=n_buckets, buckets=reused | dict.fromkeys(written, version.number)
        )
        version.info["n_bytes"] = reused_bytes + get_scan_size_bytes(
            self._scan_buckets(version.info, written)
        )

    def _n_buckets_for(self, n_bytes: int) -> int:
        return min(
            n_bytes
            // int(self._spark.conf.get(BUCKET_BYTES_KEY, str(_DEFAULT_BUCKET_BYTES))),
            _MAX_BUCKETS,
        )

    def _spread_if_large(self, version: Version) -> None:
        n_needed = self._n_buckets_for(version.info["n_bytes"])
        if n_needed >= 2 * version.info["n_buckets"]:
            rows = self.read()
            with small_tasks(rows), self._folder.publish(
                layout=self._layout, notes=version.info["notes"]
            ) as new_version:
                self._write(
                    self._bucketed(rows, n_needed, self._lie_together(rows, n_needed)),
                    new_version,
                    n_needed,
                    {},
                    0,
                )


class AppendTables(_StoredTable):
    """A group of append-only tables. Each append commits atomically across all of them.

    Each append gets its own directory, with the rows in each file sorted by the table's first column.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, str]):
        super().__init__(spark, root, None, schemas=dict(schemas))
        self._schemas = schemas

    def append(self, rows_by_table: Mapping[str, DataFrame], **notes) -> None:
        """Append rows to every table. ``rows_by_table`` is keyed by table name."""
        version_numbers, sizes = self._appends()
        with self._folder.publish(
            version_numbers, layout=self._layout, notes=notes
        ) as version:

            def write_table(name: str) -> int:
                schema = self._schemas[name]
                path = f"{version.path}/{name}"
                columns = StructType.fromDDL(schema).names
                rows_by_table[name].selectExpr(*columns).sortWithinPartitions(
                    columns[0]
                ).write.parquet(path)
                return sizes[name] + get_scan_size_bytes(self._scan(schema, [path]))

            new_sizes = run_concurrently(
                self._spark, *(partial(write_table, name) for name in self._schemas)
            )
            version.info["n_bytes"] = dict(zip(self._schemas, new_sizes))

    def read(self, name: str) -> DataFrame:
        """Read all rows of one table. Raise ``DamagedInputError`` if files are missing."""
        version_numbers, sizes = self._appends()
        rows = self._scan(
            self._schemas[name],
            [f"{self._folder.path(number)}/{name}" for number in version_numbers],
        )
        return validate_scan_size(rows, sizes[name], self._folder.root)

    def _appends(self) -> tuple[list[int], dict[str, int]]:
        """Return the version numbers that make up the tables, and each table's size in bytes."""
        latest = self._folder.latest()
        if latest is None:
            return [], dict.fromkeys(self._schemas, 0)
        return [*latest.builds_on, latest.number], latest.info["n_bytes"]
