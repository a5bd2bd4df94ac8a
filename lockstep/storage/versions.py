"""Numbered, write-once versions of a job's output.

    ROOT/v000001/TABLE/part-*.parquet   table data for version 1
    ROOT/v000002/_same/TABLE.1          reference from version 2 to a table in version 1
    ROOT/_claims/000001                 claim marker: the version number is reserved
    ROOT/_commits/000001.LABEL          commit marker: all tables are fully written

Readers see only versions with a commit marker, so a version's tables become visible atomically. Nothing is
overwritten: an interrupted run leaves an uncommitted folder that readers ignore. Markers roll over to
`_claims.1` and `_commits.1` when a folder is full, so finding the latest versions never lists the whole history.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from lockstep.errors import InputError, ConcurrentModificationError
from lockstep.session import run_concurrently
from lockstep.storage import folders
from lockstep.storage.scratch import resolve_job_folder, write_table

logger = logging.getLogger(__name__)

MARKERS_PER_FOLDER = 256

_STATE = "state"


@dataclass
class Version:
    """A single output version, consisting of named tables."""

    spark: SparkSession = field(repr=False)
    root: str
    number: int
    label: str = ""
    _written: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def path(self, table: str) -> str:
        """Return the path of `table` in this version."""
        return f"{self.root}/v{self.number:06d}/{table}"

    def has(self, table: str) -> bool:
        """Return whether this version contains or references `table`."""
        return self._holder(table) is not None

    def read(self, table: str) -> DataFrame:
        """Read `table` from this version."""
        if table in self._written:
            return self._written[table]
        return self.spark.read.parquet((self._holder(table) or self).path(table))

    def write(self, **tables: DataFrame) -> None:
        """Write tables concurrently to this uncommitted version."""
        written = run_concurrently(
            self.spark,
            lambda table: write_table(tables[table], self.path(table)),
            tables,
        )
        self._written.update(zip(tables, written))

    def share(self, table: str, source_version: "Version") -> None:
        """Reference an earlier version's table from this uncommitted version, without copying the data."""
        folders.create_marker(
            self.spark,
            self.path(f"_same/{table}.{source_version._holder(table).number}"),
        )

    def _holder(self, table: str) -> "Version | None":
        """Return the version that physically stores `table`, or None if it is not found."""
        if folders.exists(self.spark, self.path(table)):
            return self
        references = dict(
            name.rsplit(".", 1)
            for name in folders.names_in(self.spark, self.path("_same"))
        )
        return (
            Version(self.spark, self.root, int(references[table]))
            if table in references
            else None
        )


class VersionedStore:
    """Manages the versions stored under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._last_folder = 0
        self._based_on: int | None = None
        self._stored_state: DataFrame | None = None

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first, listing marker folders lazily."""
        for folder in range(self._find_last_folder(), -1, -1):
            markers = (
                name.partition(".")
                for name in folders.names_in(
                    self.spark, self._markers("commits", folder)
                )
            )
            commits = sorted(
                ((int(number), label) for number, _, label in markers if number),
                reverse=True,
            )
            yield from (
                Version(self.spark, self.root, number, label)
                for number, label in commits
            )

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(self.newest_first())[::-1]

    def latest(self, having: str | None = None) -> Version | None:
        """Return the latest committed version, or None. If `having` is given, the version must contain that table."""
        return next(
            (
                version
                for version in self.newest_first()
                if having is None or version.has(having)
            ),
            None,
        )

    def current_state(self, initial: DataFrame) -> DataFrame:
        """Return the last deployment's `state` table, or `initial` if there is none. Dry runs do not write state.

        The next commit uses optimistic concurrency control: it fails if another run has committed state since this read.
        """
        latest = self.latest(having=_STATE)
        self._based_on, self._stored_state = (
            (latest.number, latest.read(_STATE)) if latest else (0, None)
        )
        if latest and set(self._stored_state.columns) != set(initial.columns):
            raise InputError(f"{self.root} holds the state of another kind of job")
        return self._stored_state if latest else initial

    @contextmanager
    def new_version(self, label: str = "") -> Iterator[Version]:
        """Open the next version and commit it only if the block exits without an exception."""
        folder = self._find_last_folder()
        claims = (
            int(name)
            for name in folders.names_in(self.spark, self._markers("claims", folder))
            if name.isdigit()
        )
        number = 1 + max(claims, default=folder * MARKERS_PER_FOLDER)
        while not self._mark("claims", number):
            number += 1
        yield Version(self.spark, self.root, number, label)
        if self._based_on is not None:
            newer_versions = takewhile(
                lambda version: version.number > self._based_on, self.newest_first()
            )
            if any(version.has(_STATE) for version in newer_versions):
                raise ConcurrentModificationError(
                    f"another run stored a version in {self.root} while this one was under way"
                )
            self._based_on, self._stored_state = number, None
        self._mark("commits", number, label)
        logger.info("stored version %d in %s", number, self.root)

    def commit(self, **tables: DataFrame) -> Version:
        """Commit the tables as the next version. A `state` returned by `current_state` is referenced, not rewritten."""
        with self.new_version() as version:
            if _STATE in tables and tables[_STATE] is self._stored_state:
                version.share(_STATE, Version(self.spark, self.root, self._based_on))
                del tables[_STATE]
            version.write(**tables)
        return version

    def _markers(self, kind: str, folder: int) -> str:
        return f"{self.root}/_{kind}" + (f".{folder}" if folder else "")

    def _mark(self, kind: str, number: int, label: str = "") -> bool:
        name = f"{number:06d}" + (f".{label}" if label else "")
        return folders.create_marker(
            self.spark, f"{self._markers(kind, number // MARKERS_PER_FOLDER)}/{name}"
        )

    def _find_last_folder(self) -> int:
        while folders.exists(
            self.spark, self._markers("claims", self._last_folder + 1)
        ):
            self._last_folder += 1
        return self._last_folder


def open_job_store(
    spark: SparkSession, output_dir: str | None, job: str
) -> VersionedStore:
    """Open the versioned store in the folder returned by `resolve_job_folder`."""
    return VersionedStore(spark, resolve_job_folder(spark, output_dir, job))
