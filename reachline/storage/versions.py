"""Atomic output replacement using versioned directories.

An output directory contains numbered versions: ``v000001``, ``v000002`` and so on. A job writes the next version and
then adds a ``_COMMIT`` marker; readers use the highest committed version. An interrupted job therefore leaves the
previous version current, and no data has to be moved, which object stores cannot do atomically.

A writer only deletes data that it wrote itself. Use ``superseded`` to list obsolete versions from earlier runs.
"""

import json
import posixpath
import re
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from reachline.errors import DamagedInputError, MissingInputError
from reachline.files import FileSystem, OwnedDirectory, get_scan_size_bytes

VERSION_NAME_PATTERN = re.compile(r"v(\d{6,})")

_STARTED_MARKER = "_STARTED"


@dataclass(frozen=True)
class Version:
    """One version of an output. ``info`` is its commit metadata, stored as JSON."""

    number: int
    path: str
    info: dict

    @property
    def builds_on(self) -> list[int]:
        """The earlier versions whose files this version still references."""
        return [
            number
            for first, last in self.info.get("builds_on", [])
            for number in range(first, last + 1)
        ]

    def build_on(self, numbers: Iterable[int]) -> None:
        """Record the earlier versions that this one depends on, as inclusive ranges. Call before committing."""
        ranges = [
            list(group)
            for _, group in groupby(
                enumerate(sorted(set(numbers))), lambda pair: pair[1] - pair[0]
            )
        ]
        if ranges:
            self.info["builds_on"] = [[group[0][1], group[-1][1]] for group in ranges]


class VersionedFolder:
    """A versioned output directory that supports a single writer and concurrent readers.

    A writer that commits repeatedly, such as a stream, can set ``keep`` to retain only that many recent versions. After
    each commit it deletes its own older versions that these no longer reference. Readers must finish before then.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("keep must be at least 1")
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        self._kept: deque[Version] = deque(maxlen=keep or 1)
        self._retires = keep is not None
        self._own: dict[int, OwnedDirectory] = {}

    def path(self, number: int) -> str:
        return f"{self.root}/v{number:06d}"

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(None, map(self._load, reversed(self._numbers())))

    def versions_after(self, number: int) -> list[Version]:
        """Return all committed versions after ``number``, newest first. Raise if any of them has been deleted."""
        newer_versions, version = [], self.current()
        while version.number > number:
            newer_versions.append(version)
            if version.info.get("follows", 0) <= number:
                break
            version = self.version(version.info["follows"])
        return newer_versions

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return self._still_newest() or next(self.versions(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise if there is none.

        Data without any committed version is treated as corrupt, since its ``_COMMIT`` marker may have been lost.
        """
        version = self.latest()
        if version is None and any(
            self.files.first_visible_name(self.path(n)) for n in self._numbers()
        ):
            raise DamagedInputError(
                f"{self.root} holds data, but no version of it is marked as finished"
            )
        if version is None:
            raise MissingInputError(f"nothing has been published in {self.root}")
        return version

    def version(self, number: int) -> Version:
        """Return the committed version with this number, whether or not it is current."""
        version = self._load(number)
        if version is None:
            raise DamagedInputError(
                f"{self.path(number)} is incomplete or has been removed"
            )
        return version

    def superseded(self) -> list[str]:
        """Return the paths of older versions, committed or abandoned, that the current version does not reference."""
        latest = self.current()
        return [
            self.path(n)
            for n in sorted(set(self._numbers()) - set(latest.builds_on))
            if n < latest.number
        ]

    @contextmanager
    def publish(self, builds_on: Iterable[int] = (), **info) -> Iterator[Version]:
        """Yield a new version to write to. Commit it if the block succeeds, or delete its data if the block raises."""
        cached_latest = self._still_newest()
        number = (
            cached_latest.number if cached_latest else max(self._numbers(), default=0)
        ) + 1
        previous = cached_latest or self.latest()
        version = Version(
            number,
            self.path(number),
            info | ({"follows": previous.number} if previous else {}),
        )
        version.build_on(builds_on)
        # If two writers pick the same version number, the second fails here instead of mixing in its files.
        self._own[number] = self.files.claim_folder(version.path, _STARTED_MARKER)
        try:
            yield version
        except Exception:
            self._empty(number)
            raise
        if number in self._own:
            self.files.create_atomically(
                f"{version.path}/_COMMIT", json.dumps(version.info)
            )
            self._kept.append(version)
            self._retire()

    def withdraw(self, version: Version) -> None:
        """Abort from inside a ``publish`` block, deleting the new version and leaving the previous one current."""
        self._own.pop(version.number).remove()

    def _retire(self) -> None:
        if not self._retires:
            self._own.clear()
        for number in self._own.keys() - {
            n for retained in self._kept for n in (retained.number, *retained.builds_on)
        }:
            self._empty(number)

    def _empty(self, number: int) -> None:
        """Delete one of this writer's versions but keep its number reserved, so that its path is never reused."""
        if folder := self._own.pop(number, None):
            folder.remove()
            self.files.create(f"{folder.path}/{_STARTED_MARKER}")

    def _still_newest(self) -> Version | None:
        """Return this writer's last commit if no newer version exists, to avoid listing an ever-growing directory."""
        last_commit = self._kept[-1] if self._kept else None
        return (
            last_commit
            if last_commit and not self.files.exists(self.path(last_commit.number + 1))
            else None
        )

    def _load(self, number: int) -> Version | None:
        path = self.path(number)
        is_committed = self.files.exists(f"{path}/_COMMIT")
        return (
            Version(number, path, json.loads(self.files.read_text(f"{path}/_COMMIT")))
            if is_committed
            else None
        )

    def _numbers(self) -> list[int]:
        return sorted(
            int(match[1])
            for match in map(
                VERSION_NAME_PATTERN.fullmatch, self.files.names(self.root)
            )
            if match
        )


def resolve_version(spark: SparkSession, path: str) -> Version | None:
    """Return the version at ``path``, or None if it is not a version directory. The version must be committed."""
    root, name = posixpath.split(path.rstrip("/"))
    match = VERSION_NAME_PATTERN.fullmatch(name)
    if not match:
        return None
    folder = VersionedFolder(spark, root or ".")
    is_unversioned = folder.files.exists(path) and not folder.files.exists(
        f"{path}/{_STARTED_MARKER}"
    )
    return None if is_unversioned else folder.version(int(match[1]))


def validate_scan_size(scan: DataFrame, expected_bytes: int, source: str) -> DataFrame:
    """Check that a plain scan's total file size matches the size recorded at write time, and return the scan."""
    if (actual_bytes := get_scan_size_bytes(scan)) != expected_bytes:
        raise DamagedInputError(
            f"{source} was written with {expected_bytes} bytes of data but now has {actual_bytes}"
        )
    return scan
