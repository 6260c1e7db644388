"""Append-only manifest of everything a run wrote.

Each entry names a step, a source or table, a load stamp, the rows written
and where they went.  Entries are only ever appended; readers take the newest
entry per step and source.  A rollback entry names a load stamp: entries that
the given steps wrote for that load or later ones no longer count, so a load
that arrives late can be merged in its turn.  A batch of entries is written as one file, so
the tables of one load become visible together.  The file is named by the number
of its first entry: of two writers that start from the same state, only the
first can append.  The manifest holds one row per table and load, so reading it
on the driver is cheap at any data size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("load_date", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("db_table", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("live_rows", T.LongType()),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("missing_keys", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)


ROLLBACK = "rollback"
# A load that was taken out again: it stays landed, but is not merged any more.
WITHDRAWN = "withdrawn"


class ManifestConflict(RuntimeError):
    """Another writer has appended since this manifest was read; nothing was recorded."""


class Manifest:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._rows: list[Row] | None = None

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def refresh(self) -> None:
        """Forget the cached entries; the next read goes back to storage."""
        self._rows = None

    def _all(self) -> list[Row]:
        if self._rows is None:
            self._rows = sorted(self.entries().collect(), key=lambda r: r["seq"])
        return self._rows

    def rows(self, step: str | None = None) -> list[Row]:
        """Entries that still count, in the order they were written."""
        out: list[Row] = []
        for r in self._all():
            if r["step"] == ROLLBACK:
                out = [x for x in out if x["step"] != r["source"] or x["load_date"] < r["load_date"]]
            elif step is None or r["step"] == step:
                out.append(r)
        return out

    def roll_back(self, stamp: str, steps: Iterable[str]) -> None:
        """From now on, entries of ``steps`` for load ``stamp`` and later ones don't count."""
        self.append({"step": ROLLBACK, "source": s, "load_date": stamp} for s in steps)

    def latest(self, step: str, until: str | None = None) -> dict[str, Row]:
        """Newest entry per source for a step (greatest load stamp, then last written), of loads up to ``until``."""
        out: dict[str, Row] = {}
        for r in self.rows(step):
            if until is not None and r["load_date"] > until:
                continue
            cur = out.get(r["source"])
            if cur is None or (r["load_date"], r["seq"]) >= (cur["load_date"], cur["seq"]):
                out[r["source"]] = r
        return out

    def recorded_loads(self, step: str) -> set[str]:
        return {r["load_date"] for r in self.rows(step)}

    def append(self, entries: Iterable[Mapping[str, Any]]) -> None:
        entries = list(entries)
        if not entries:
            return
        existing = self._all()
        start = existing[-1]["seq"] + 1 if existing else 0
        rows = []
        for i, e in enumerate(entries):
            rows.append(tuple(e.get(f.name) for f in MANIFEST_SCHEMA.fields[:-1]) + (start + i,))
        self._add_file(self.spark.createDataFrame(rows, MANIFEST_SCHEMA), f"entries-{start:012d}.parquet")
        self._rows = None

    def _add_file(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as one file beside the manifest, then move it in; a name that is taken is an error."""
        jvm, work = self.spark._jvm, f"{self.path}-{uuid.uuid4().hex}"
        hadoop, conf = jvm.org.apache.hadoop.fs, self.spark._jsc.hadoopConfiguration()
        df.coalesce(1).write.parquet(work)
        folder = hadoop.Path(work)
        files = folder.getFileSystem(conf)
        (part,) = [f.getPath() for f in files.listStatus(folder) if f.getPath().getName().startswith("part-")]
        target = hadoop.Path(f"{self.path}/{name}")
        files.mkdirs(target.getParent())
        # This rename never replaces a file.
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            hadoop.FileContext.getFileContext(files.getUri(), conf).rename(part, target, options)
        except Py4JJavaError as error:
            if "AlreadyExists" not in str(error.java_exception):
                raise
            raise ManifestConflict(f"{self.path}: another writer has recorded {name}") from None
        finally:
            files.delete(folder, True)


class Draft(Manifest):
    """A manifest whose new entries are held back until all are published together."""

    def __init__(self, manifest: Manifest):
        super().__init__(manifest.spark, manifest.path)
        self.manifest = manifest
        self.pending: list[dict] = []

    def append(self, entries: Iterable[Mapping[str, Any]]) -> None:
        new = [{f.name: e.get(f.name) for f in MANIFEST_SCHEMA.fields} for e in entries]
        last = self._all()[-1]["seq"] if self._all() else -1
        self.pending += new
        self._rows = [*self._all(), *(Row(**(e | {"seq": last + 1 + i})) for i, e in enumerate(new))]

    def publish(self) -> None:
        self.manifest.append(self.pending)
        self.pending = []
