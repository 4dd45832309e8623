"""A catalog whose versions follow each other, with one current version at any time.

A change reads the current version, writes a whole new one beside it, and then publishes that. If
another change was published in between, the new version rests on an outdated catalog and is
refused, and the change has to be made again. So of two changes at once neither is lost and both
can't hand out the same slot.

Layout: ``log/<number>`` names the folder that holds the tables of that version. Log entries are
only ever added. A file of that name can be made once, which decides who comes first. This holds
for local disks and for HDFS, but not for object stores that copy instead of renaming.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rackline.sources.tables import CATALOG_TABLES, Tables


class StaleCatalog(RuntimeError):
    """The catalog has changed since the version that a change was based on."""


@dataclass(frozen=True)
class Version:
    """A published version: its number, its folder and its tables."""

    number: int
    folder: str
    tables: dict[str, DataFrame]


class CatalogStore:
    """The versions under ``folder``. An empty store starts with the tables in ``first``."""

    def __init__(self, spark: SparkSession, folder: str, first: str | None = None):
        self._spark = spark
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        log = self._path(f"{folder.rstrip('/')}/log")
        self._files = log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._files.mkdirs(log)
        self._log = self._files.makeQualified(log)
        self._folder = str(self._log.getParent())
        if first is not None and not self._numbers():
            try:
                self.publish(0, first)
            except StaleCatalog:
                pass        # another session has just started the store

    def _numbers(self) -> list[int]:
        names = [s.getPath().getName() for s in self._files.listStatus(self._log)]
        return sorted(int(n) for n in names if n.isdigit())

    def current(self) -> Version:
        """The version that was published last."""
        numbers = self._numbers()
        if not numbers:
            raise LookupError(f"no catalog version in {self._folder}")
        entry = str(self._path(self._log, f"{numbers[-1]:020d}"))
        folder = self._spark.read.text(entry).first()[0]
        tables = Tables(self._spark, folder)
        return Version(numbers[-1], folder, {n: getattr(tables, n) for n in CATALOG_TABLES})

    def new_folder(self) -> str:
        """Where a change may write its version before it publishes it."""
        return f"{self._folder}/versions/{uuid.uuid4().hex}"

    def publish(self, base: int, folder: str) -> int:
        """Make ``folder`` the version after ``base``; fails if ``base`` is not current any more."""
        draft = self._path(self._log, f".{uuid.uuid4().hex}")
        entry = self._path(self._log, f"{base + 1:020d}")
        out = self._files.create(draft, False)
        out.write(bytearray(folder.encode()))
        out.close()
        if self._log.toUri().getScheme() == "file":
            # Renaming a local file would replace an entry of that name; linking never does.
            try:
                os.link(draft.toUri().getPath(), entry.toUri().getPath())
                made = True
            except FileExistsError:
                made = False
        else:
            made = not self._files.exists(entry) and self._files.rename(draft, entry)
        self._files.delete(draft, False)
        if not made:
            raise StaleCatalog(f"version {base} of the catalog is outdated")
        return base + 1

    def change(self, job: Callable[[dict[str, DataFrame], str], DataFrame],
               attempts: int = 5) -> DataFrame:
        """Run ``job`` on the current tables and publish the version that it writes.

        ``job`` gets the tables and a new folder, as the catalog jobs of
        :mod:`rackline.operators.changes` do, and returns its report. It must write every catalog
        table there. If its base is outdated when it is done, it is run again on the new current
        version, up to ``attempts`` times in all.
        """
        for attempt in range(attempts):
            base, folder = self.current(), self.new_folder()
            report = job(base.tables, folder)
            try:
                self.publish(base.number, folder)
                return report
            except StaleCatalog:
                if attempt == attempts - 1:
                    raise
        raise ValueError("at least one attempt is needed")
