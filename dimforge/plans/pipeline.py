"""The nightly pipeline: land, stage, load the warehouse, publish gold reports.

Every step records what it wrote in one manifest under ``root``; the next
step reads the newest entry per source.  A refresh processes only loads that
the manifest does not yet hold, so running it again with no new load changes
nothing.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.casts import to_date_strict
from dimforge.plans.gold import GOLD, REPORTS, publish_reports
from dimforge.plans.manifest import Manifest
from dimforge.plans.sales import SOURCE_ORDER, SalesInputs, stage_source
from dimforge.plans.warehouse import STEP as WAREHOUSE_STEP
from dimforge.plans.warehouse import WarehouseLoader
from dimforge.sources.files import write_observed
from dimforge.sources.jdbc import jdbc_overwrite
from dimforge.sources.snapshots import land_loads, read_snapshots, row_checksum, snapshot_path

log = logging.getLogger(__name__)

INGEST = "ingest"
STAGING = "staging"


class SalesPipeline:
    def __init__(self, inputs: SalesInputs, root: str, *, delete_missing: bool = True,
                 buckets: int | dict[str, int] | None = None, database: str | None = None,
                 max_missing_share: float | None = None):
        self.inputs = inputs
        # JDBC address of a database that gets a copy of each staging table.
        self.database = database
        self.spark = inputs.spark
        self.root = root.rstrip("/")
        self.manifest = Manifest(self.spark, f"{self.root}/_manifest")
        self.warehouse = WarehouseLoader(
            self.spark, inputs.spec, self.root, delete_missing=delete_missing, manifest=self.manifest,
            buckets=buckets, max_missing_share=max_missing_share,
        )

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    # -- landing ---------------------------------------------------------------------------

    def ingest(self, stamps: list[str] | None = None, pairs: list[tuple[str, str]] | None = None) -> list[dict]:
        """Land every announced load not landed yet, all sources; entries appended after the writes.

        ``pairs`` lands exactly the given (source, load stamp) pairs instead.
        """
        ann = self.inputs.announced()
        done = {(r["source"], r["load_date"]) for r in self.manifest.rows(INGEST)}
        if pairs is None:
            pairs = [(src, s) for src in SOURCE_ORDER for s in ann.get(src, []) if stamps is None or s in stamps]
        jobs: dict[str, list[str]] = {}
        for src, stamp in pairs:
            if (src, stamp) not in done:
                jobs.setdefault(src, []).append(stamp)

        def land(item):
            src, stamps_of_src = item
            rows = self.inputs.snapshots(src).where(F.col("load_date").isin(stamps_of_src))
            counts = land_loads(rows, self.bronze, src, stamps_of_src)
            return [
                {"step": INGEST, "source": src, "load_date": s, "record_count": counts[s][0], "checksum": counts[s][1], "db_table": None,
                 "path": snapshot_path(self.bronze, src, s)}
                for s in stamps_of_src
            ]

        with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
            entries = [e for batch in pool.map(land, sorted(jobs.items())) for e in batch]
        self.manifest.append(entries)
        return entries

    def landed(self, source: str) -> DataFrame:
        return read_snapshots(self.spark, self.bronze, source, list(self.inputs.spec.sources[source].columns))

    def altered_loads(self) -> DataFrame:
        """Landed loads that no longer hold what was landed: (source, load_date, landed_rows, found_rows).

        Their checksums show a changed value even where the counts agree.
        """
        out = None
        for source, columns in ((s, self.inputs.spec.sources[s].columns) for s in SOURCE_ORDER):
            landed = {r["load_date"]: r for r in self.manifest.rows(INGEST) if r["source"] == source}
            if not landed:
                continue
            known = self.spark.createDataFrame([(s, r["record_count"], r["checksum"]) for s, r in landed.items()], "load_date string, landed_rows long, checksum string")
            found = self.landed(source).groupBy("load_date").agg(F.count(F.lit(1)).alias("found_rows"), row_checksum(list(columns)).alias("found"))
            both = known.join(found, "load_date", "left").where(~F.coalesce("found", F.lit("0")).eqNullSafe(F.col("checksum")))
            part = both.select(F.lit(source).alias("source"), "load_date", "landed_rows", F.coalesce("found_rows", F.lit(0)).alias("found_rows"))
            out = part if out is None else out.unionAll(part)
        return self.spark.createDataFrame([], "source string, load_date string, landed_rows long, found_rows long") if out is None else out

    # -- staging ---------------------------------------------------------------------------

    def stage(self, stamp: str | None = None, sources: list[str] | None = None) -> list[dict]:
        """Stage each source's newest landed load (or ``stamp``) into its staging table.

        A source with nothing landed is skipped and reported.  Each staging
        table version goes to a fresh folder; the manifest names the current one.
        """
        latest = self.manifest.latest(INGEST)
        jobs = []
        for src in SOURCE_ORDER:
            if sources is not None and src not in sources:
                continue
            if stamp is not None:
                hit = [r for r in self.manifest.rows(INGEST) if r["source"] == src and r["load_date"] == stamp]
                entry = hit[-1] if hit else None
            else:
                entry = latest.get(src)
            if entry is None:
                log.warning("source %s has no landed snapshot; skipped", src)
                continue
            jobs.append((src, entry["load_date"]))

        def run(job):
            src, s = job
            source = self.inputs.spec.sources[src]
            rows = self.inputs.spread(self.landed(src).where(F.col("load_date") == s))
            staged = stage_source(rows, source)
            path = f"{self.root}/silver/{source.staging_table}/{s}-{uuid.uuid4().hex[:12]}"
            m = write_observed(staged, path)
            if self.database is not None:
                jdbc_overwrite(self.spark.read.parquet(path), self.database, source.staging_table)
            return {"step": STAGING, "source": src, "load_date": s, "record_count": m["rows"],
                    "db_table": source.staging_table, "path": path}

        with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
            entries = list(pool.map(run, jobs))
        self.manifest.append(entries)
        return entries

    def staging_table(self, name: str) -> DataFrame:
        hits = [r for r in self.manifest.rows(STAGING) if r["db_table"] == name]
        if not hits:
            raise KeyError(f"no staging table {name}")
        best = max(hits, key=lambda r: (r["load_date"], r["seq"]))
        return self.spark.read.parquet(best["path"])

    # -- warehouse and gold ----------------------------------------------------------------

    def load_warehouse(self, stamp: str) -> None:
        """Merge the staged tables of one load into the warehouse."""
        staged = {}
        for r in self.manifest.rows(STAGING):
            if r["load_date"] == stamp:
                staged[r["source"]] = self.spark.read.parquet(r["path"])
        cal = self.inputs.spec.calendar
        if cal is not None and cal.source in staged:
            raw = self.landed(cal.source).where(F.col("load_date") == stamp)
            staged[cal.name] = raw.select(to_date_strict(cal.date_column).alias(cal.date_column))
        self.warehouse.apply_load(stamp, staged)

    def process(self, stamp: str) -> None:
        """Land, stage and merge one announced load."""
        self.ingest([stamp])
        self.stage(stamp)
        self.load_warehouse(stamp)

    def publish_gold(self) -> list[dict]:
        """Write the four reports from one warehouse version, following what changed since the last ones."""
        return publish_reports(self.warehouse, self.manifest, self.root)

    def gold_summary(self) -> DataFrame:
        latest = self.manifest.latest(GOLD)
        paths = [r["path"] for r in latest.values()]
        return (
            self.manifest.entries()
            .where((F.col("step") == GOLD) & F.col("path").isin(paths))
            .select(F.col("source").alias("report"), F.col("record_count").alias("rows"))
        )

    def refresh(self) -> DataFrame:
        """Process every announced load not yet in the warehouse, oldest first.

        A load that arrives late, or a source that follows later, is merged in its
        turn: the loads after it are merged again.  Reports are published again
        if a stopped run left them behind the warehouse.
        """
        announced: dict[str, list[str]] = {}
        for source, stamps in self.inputs.announced().items():
            for stamp in stamps:
                announced.setdefault(stamp, []).append(source)
        first = self.warehouse.rewind(announced)
        if first is None:
            written = [r["seq"] for r in self.manifest.rows(WAREHOUSE_STEP)]
            published = self.manifest.latest(GOLD)
            if written and (len(published) < len(REPORTS) or min(r["seq"] for r in published.values()) < max(written)):
                self.publish_gold()
            return self.gold_summary()
        for stamp in sorted(s for s in announced if s >= first and s not in self.warehouse.withdrawn()):
            self.process(stamp)
            self.publish_gold()
        return self.gold_summary()


__all__ = ["SalesPipeline", "INGEST", "STAGING", "GOLD", "WAREHOUSE_STEP"]
