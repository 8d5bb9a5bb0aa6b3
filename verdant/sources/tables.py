"""Stored tables that are replaced whole.

Each write goes to a fresh version folder ``<root>/<name>/v=<time>-<id>``.
Spark's job commit writes ``_SUCCESS`` last, and readers only ever open the
newest version that has it, so a reader never sees a half-written table and a
job stopped mid-write leaves the previous version in place. A rerun simply
commits a newer version.

Tables that belong together are committed as a :class:`TableSet`: its manifest
names one version of each, and a new one appears only when all are written. A
table that grows may consist of several versions, read together as its parts.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"


class TableStore:
    """A folder of named tables, each replaced atomically by versioning."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jpath.getFileSystem(conf), jpath

    def file_state(self, uri: str) -> tuple[str, int, int]:
        """A file's place, size and time of change."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        status = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        return uri, status.getLen(), status.getModificationTime()

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        fs, jpath = self._fs(f"{self.root}/{name}")
        if not fs.exists(jpath):
            return []
        jvm = self.spark.sparkContext._jvm
        found = []
        for status in fs.listStatus(jpath):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(child, _MARKER)):
                    found.append(child.getName())
        return sorted(found)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def version(self, name: str) -> str:
        """The newest committed version, '' without one; later writes compare as larger, in any store."""
        return max(self.versions(name), default="")

    def names(self) -> list[str]:
        """Tables that have a committed version."""
        fs, jpath = self._fs(self.root)
        found = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
        return sorted(name for name in found if self.exists(name))

    def write_once(self, df: DataFrame, name: str) -> None:
        """Write a table whose content is fixed by its name, such as a replayed micro-batch, unless it is there."""
        if not self.exists(name):
            self.write(df, name)

    def read_all(self) -> DataFrame:
        """The rows of all tables, which must have equal columns."""
        return self.spark.read.parquet(*(self.location(name) for name in self.names()))

    def location(self, name: str) -> str:
        found = self.versions(name)
        if not found:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return f"{self.root}/{name}/{found[-1]}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
        """Commit ``df`` as the newest version of ``name`` and return its folder."""
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        writer = df.write.mode("errorifexists").format(fmt).option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def read_version(self, name: str, version: str | list[str]) -> DataFrame:
        """A committed version, or the rows of several that are parts of one table."""
        parts = [version] if isinstance(version, str) else version
        return self.spark.read.parquet(*(f"{self.root}/{name}/{part}" for part in parts))

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        return self.spark.read.format(fmt).load(self.location(name))

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write then read back: the returned frame starts from the stored table."""
        self.write(df, name, partition_by)
        return self.read(name)


class TableSet:
    """Tables that readers always see as one consistent set.

    A manifest, a small file in ``<root>/_sets``, names a version of every table. It is written under another name and
    then renamed, so it is there whole or not at all; the newest one counts.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.folder = f"{store.root}/_sets"

    def newest(self) -> str:
        """The name of the newest manifest, '' without one."""
        fs, folder = self.store._fs(self.folder)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((n for n in names if n.endswith(".json") and n[0].isdigit()), default="")

    def versions(self, manifest: str | None = None) -> dict[str, str | list[str]]:
        """The version of each table in a manifest, the newest by default; a list for a table of several parts."""
        manifest = self.newest() if manifest is None else manifest
        if not manifest:
            return {}
        fs, path = self.store._fs(f"{self.folder}/{manifest}")
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read(self, name: str) -> DataFrame:
        """A table of the newest set."""
        found = self.versions()
        if name not in found:
            raise FileNotFoundError(f"no committed table {name!r} under {self.store.root}")
        return self.store.read_version(name, found[name])

    def draft(self, keep: bool = False) -> SetDraft:
        """A set in the making: a new one, or with ``keep`` the newest one with more tables."""
        return SetDraft(self, self.newest(), keep)


class SetDraft:
    """Tables written for the next manifest; nobody else sees them before :meth:`commit`."""

    def __init__(self, tables: TableSet, start: str, keep: bool):
        self._set, self._start, self._keep = tables, start, keep
        self.versions = tables.versions(start) if keep else {}

    def write(self, df: DataFrame, name: str) -> None:
        self.versions[name] = self._set.store.write(df, name).rsplit("/", 1)[1]

    def read(self, name: str) -> DataFrame:
        return self._set.store.read_version(name, self.versions[name])

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        self.write(df, name)
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows as one more part of a table, leaving the others as they are, and return the new rows as stored."""
        before = self.versions[name]
        self.write(df, name)
        added = self.versions[name]
        self.versions[name] = [*([before] if isinstance(before, str) else before), added]
        return self._set.store.read_version(name, added)

    def commit(self) -> bool:
        """Make the set the newest one.

        Tables added to an older set are given up, with False as the answer, when another set was committed meanwhile:
        they may be made from tables that it replaced.
        """
        if self._keep and self._set.newest() != self._start:
            return False
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json"
        fs, unfinished = self._set.store._fs(f"{self._set.folder}/unfinished-{name}")
        stream = fs.create(unfinished, False)
        stream.write(bytearray(json.dumps(self.versions, indent=1).encode()))
        stream.close()
        if not fs.rename(unfinished, self._set.store._fs(f"{self._set.folder}/{name}")[1]):
            raise OSError(f"the manifest {name} can't be renamed")
        return True
