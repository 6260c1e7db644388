"""Load a warehouse from a spec, one full-snapshot load at a time.

For each load, in dependency order, every table's new version is computed
from its previous published version and the load's staged rows, written to a
fresh folder, and checked.  Only when every table of the load has passed are
the new versions recorded in the manifest, in one append.  Readers follow the
manifest, so a stopped or failed load leaves the previous warehouse current
and its stray folders are never read.  Restarting skips loads already
recorded and replays the rest from the recorded tables.

A snapshot that arrives cut off would mark much of the warehouse as deleted.
With ``max_missing_share``, each source's snapshot is first compared with the
stored keys; one that lacks too many is held back, and the manifest says so.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from functools import reduce
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.casts import resolve_type
from dimforge.functions.dates import load_ts_literal
from dimforge.operators.batch import REJECT_SCHEMA, Parent, prepare_batch
from dimforge.operators.calendar import CALENDAR_COLUMNS, extend_calendar, year_span
from dimforge.operators.keys import DEFAULT_BROADCAST_ROWS
from dimforge.operators.merge import AUDIT_COLUMNS, merge_snapshot
from dimforge.plans.manifest import WITHDRAWN, Draft, Manifest
from dimforge.plans.spec import Entity, WarehouseSpec
from dimforge.sources.files import write_observed

STEP = "warehouse"
REJECTS_STEP = "rejects"
# One entry per source and load whose rows are in every table they feed.
MERGED_STEP = "merged"
# One entry per source and load compared with the stored keys before it was merged, or held back.
COMPARED_STEP = "compared"
HELD_STEP = "held"
# A held load that was reviewed and may be merged after all.
RELEASED_STEP = "released"
# What a load leaves in the manifest; a warehouse that goes back before the load forgets it.
LOAD_STEPS = (STEP, REJECTS_STEP, MERGED_STEP, COMPARED_STEP, HELD_STEP)


def _table_name(path: str) -> str:
    """Catalog name under which a bucketed table version is registered."""
    return "dimforge_v_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:20]


class LoadCheckError(RuntimeError):
    """A table failed its checks; nothing of the load was published."""


class LoadStopped(RuntimeError):
    """Raised by ``stop_after`` to stop a load part-way, as a crash would."""


@dataclass
class Version:
    path: str
    rows: int
    live_rows: int
    max_id: int
    buckets: int | None = None


class WarehouseLoader:
    """Replays full-snapshot loads into the tables of a :class:`WarehouseSpec`.

    ``root`` is a folder on shared storage that holds table versions, rejects
    and the manifest.  ``staged`` inputs are typed rows per source, as made by
    staging; nothing is collected to the driver apart from counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: WarehouseSpec,
        root: str,
        *,
        delete_missing: bool = True,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        manifest: Manifest | None = None,
        external: Mapping[str, Callable[[str], Parent]] | None = None,
        buckets: int | Mapping[str, int] | None = None,
        max_missing_share: float | None = None,
    ):
        self.spark = spark
        self.spec = spec.validate()
        self.root = root.rstrip("/")
        self.delete_missing = delete_missing
        self.broadcast_rows = broadcast_rows
        self.manifest = manifest or Manifest(spark, f"{self.root}/_manifest")
        # Parent tables kept elsewhere: name -> function of the load stamp giving
        # the parent as it stood after that load.  They are read, never merged.
        self.external = dict(external or {})
        # Keyed tables are stored hash-bucketed by natural key in this many
        # buckets (one count for all, or per table), so each load's merge
        # shuffles only the incoming batch.
        self.buckets = buckets
        # A snapshot that lacks more than this share of the stored keys is held back.
        self.max_missing_share = max_missing_share

    # -- reading the published warehouse -------------------------------------------------

    def versions(self, until: str | None = None) -> dict[str, Version]:
        """The current version of each table, or the one that load ``until`` left."""
        return {
            name: Version(r["path"], r["record_count"], r["live_rows"], r["max_id"] or 0, r["buckets"])
            for name, r in self.manifest.latest(STEP, until).items()
        }

    def open(self, name: str, v: Version) -> DataFrame:
        """A table version; bucketed versions are registered so Spark knows their layout."""
        if not v.buckets:
            return self.spark.read.parquet(v.path)
        key = self.spec.entity(name).key.target
        tname = _table_name(v.path)
        if not self.spark.catalog.tableExists(tname):
            schema = self.spark.read.parquet(v.path).schema
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {tname} ({cols}) USING parquet "
                f"CLUSTERED BY (`{key}`) INTO {v.buckets} BUCKETS LOCATION '{v.path}'"
            )
        return self.spark.table(tname)

    def table(self, name: str) -> DataFrame:
        v = self.versions().get(name)
        if v is None:
            raise KeyError(f"table {name} has not been published")
        return self.open(name, v)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.open(n, v) for n, v in self.versions().items()}

    def history(self, name: str) -> list[tuple[str, DataFrame]]:
        """The table as it stood after each load, oldest first: (load stamp, rows)."""
        last = {r["load_date"]: r["path"] for r in self.manifest.rows(STEP) if r["source"] == name}
        return [(stamp, self.spark.read.parquet(path)) for stamp, path in sorted(last.items())]

    def rejects(self) -> DataFrame:
        paths = [r["path"] for r in self.manifest.rows(REJECTS_STEP)]
        if not paths:
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        return self.spark.read.schema(REJECT_SCHEMA).parquet(*paths)

    def recorded_loads(self) -> set[str]:
        return self.manifest.recorded_loads(STEP)

    def merged(self) -> set[tuple[str, str]]:
        """(source, load stamp) of every load merged so far."""
        return {(r["source"], r["load_date"]) for r in self.manifest.rows(MERGED_STEP)}

    def held(self) -> set[tuple[str, str]]:
        """(source, load stamp) of every load held back and not released since."""
        return {(r["source"], r["load_date"]) for r in self.manifest.rows(HELD_STEP)} - self.released()

    def released(self) -> set[tuple[str, str]]:
        return {(r["source"], r["load_date"]) for r in self.manifest.rows(RELEASED_STEP)}

    def release(self, source: str, stamp: str) -> None:
        """Accept a held load after review: the next replay merges it in its turn, and the later loads again."""
        if (source, stamp) in self.held():
            self.manifest.append([{"step": RELEASED_STEP, "source": source, "load_date": stamp}])

    def comparisons(self) -> DataFrame:
        """Each compared load: (source, load_date, stored_keys, missing_keys, held)."""
        rows = [(r["source"], r["load_date"], r["live_rows"], r["missing_keys"], r["step"] == HELD_STEP)
                for step in (COMPARED_STEP, HELD_STEP) for r in self.manifest.rows(step)]
        return self.spark.createDataFrame(rows, "source string, load_date string, stored_keys long, missing_keys long, held boolean")

    def _compare(self, stamp: str, staged: Mapping[str, DataFrame], state: Mapping[str, Version]) -> tuple[dict[str, DataFrame], list[dict]]:
        """The sources of a load that may be merged, and one entry for each that was compared.

        A source is compared on the keyed table that it feeds: its live keys
        against all staged keys, whether or not the merge will accept their rows.
        """
        admitted, entries = dict(staged), []
        released = self.released()
        for entity in self.spec.entities:
            source = entity.source
            if entity.kind != "entity" or source not in staged:
                continue
            stored, missing = 0, 0
            if entity.name in state:
                stored, key = state[entity.name].live_rows, entity.key.target
                live = self.open(entity.name, state[entity.name]).where(F.col("deleted_at").isNull())
                brought = staged[source].select(F.col(entity.key.source).alias(key)).distinct()
                missing = live.select(key).join(brought, key, "left_anti").count()
            held = missing > self.max_missing_share * stored and (source, stamp) not in released
            entries.append({"step": HELD_STEP if held else COMPARED_STEP, "source": source, "load_date": stamp,
                            "db_table": entity.name, "live_rows": stored, "missing_keys": missing})
            if held:
                admitted.pop(source, None)
                if self.spec.calendar and self.spec.calendar.source == source:
                    admitted.pop(self.spec.calendar.name, None)
        return admitted, entries

    def withdrawn(self) -> set[str]:
        """Stamps of loads that were taken out again."""
        return self.manifest.recorded_loads(WITHDRAWN)

    def withdraw(self, stamp: str, later: Sequence[tuple[str, Mapping[str, DataFrame]]]) -> None:
        """Leave the warehouse as if load ``stamp`` had never arrived; ``later`` are the loads after it.

        Those are merged again from the tables as they stood before the load.
        Readers see the old warehouse until all corrected tables and rejects are
        recorded together.  A load that is not in the warehouse changes nothing.
        """
        if stamp not in self.recorded_loads():
            return
        kept, self.manifest = self.manifest, Draft(self.manifest)
        try:
            self.manifest.append([{"step": WITHDRAWN, "source": s, "load_date": stamp} for s in self.spec.sources])
            self.manifest.roll_back(stamp, LOAD_STEPS)
            self.replay(later)
            self.manifest.publish()
        finally:
            self.manifest = kept

    def rewind(self, loads: Mapping[str, Iterable[str]]) -> str | None:
        """The oldest of ``loads`` (sources by stamp) that lacks a source; None if all are merged.

        Snapshots have to be merged in order, so the warehouse goes back to how it
        stood before that load; the loads from there on are to be merged again.
        """
        settled, withdrawn = self.merged() | self.held(), self.withdrawn()
        missing = [stamp for stamp, sources in loads.items() if stamp not in withdrawn and any((s, stamp) not in settled for s in sources)]
        if not missing:
            return None
        first = min(missing)
        if any(r["load_date"] >= first for step in LOAD_STEPS for r in self.manifest.rows(step)):
            self.manifest.roll_back(first, LOAD_STEPS)
        return first

    def _merged_entries(self, stamp: str, staged: Mapping[str, DataFrame]) -> list[dict]:
        return [{"step": MERGED_STEP, "source": s, "load_date": stamp} for s in staged if s in self.spec.sources]

    def summary(self) -> DataFrame:
        """Rows, live rows and deleted rows per published table, from the manifest."""
        live = F.coalesce(F.col("live_rows"), F.col("record_count"))
        latest = self.manifest.latest(STEP)
        names = list(latest)
        df = self.manifest.entries().where(F.col("step") == STEP)
        df = df.where(F.col("path").isin([latest[n]["path"] for n in names]) if names else F.lit(False))
        return df.select(
            F.col("source").alias("table_name"),
            F.col("record_count").alias("rows"),
            live.alias("live_rows"),
            (F.col("record_count") - live).alias("deleted_rows"),
        )

    # -- loading ---------------------------------------------------------------------------

    def replay(
        self,
        loads: Sequence[tuple[str, Mapping[str, DataFrame]]],
        *,
        stop_after: int | None = None,
        reapply: bool = False,
    ) -> None:
        """Apply loads oldest first, from the first that is not merged yet (or all, with ``reapply``).

        Without ``stop_after`` the loads are pipelined: a table's merge for a
        load waits only for its own previous version and its parents in the
        same load, so the next load's dimensions merge while this load's fact
        is still running.  Loads are still recorded one at a time, in order,
        and only once every table of the load has passed its checks.
        """
        withdrawn = self.withdrawn()
        ordered = sorted((x for x in loads if x[0] not in withdrawn), key=lambda x: x[0])
        first = "" if reapply else self.rewind({st: [s for s in b if s in self.spec.sources] for st, b in ordered})
        todo = [(st, b) for st, b in ordered if first is not None and st >= first]
        # A load can only be compared with the tables once the loads before it are merged.
        if stop_after is not None or len(todo) <= 1 or self.max_missing_share is not None:
            for stamp, staged in todo:
                self.apply_load(stamp, staged, stop_after=stop_after)
            return
        self._replay_pipelined(todo)

    def _replay_pipelined(self, todo: Sequence[tuple[str, Mapping[str, DataFrame]]]) -> None:
        attempt = uuid.uuid4().hex[:12]
        published = self.versions()
        cal = self.spec.calendar.name if self.spec.calendar else None
        tasks: dict[tuple[str, int], list[tuple[str, int]]] = {}
        last_seen: dict[str, int] = {}
        per_load: list[list[str]] = []
        for i, (stamp, staged) in enumerate(todo):
            names = [n for level in self._levels(staged, None) for n in level]
            per_load.append(names)
            for n in names:
                deps = []
                if n in last_seen:
                    deps.append((n, last_seen[n]))
                if n != cal:
                    for p in self.spec.entity(n).parents():
                        if p in last_seen and p not in names:
                            deps.append((p, last_seen[p]))
                        elif p in names:
                            deps.append((p, i))
                tasks[(n, i)] = deps
            for n in names:
                last_seen[n] = i
        results: dict[tuple[str, int], tuple] = {}

        def version_of(name: str, i: int) -> Version | None:
            """The newest version of ``name`` written by loads up to ``i``, else the published one.

            A load may write no new version (a calendar that already covers
            its dates); earlier loads are then looked at.
            """
            for j in range(i, -1, -1):
                got = results.get((name, j))
                if got is not None and got[0] is not None:
                    return got[0]
            return published.get(name)

        def run(key: tuple[str, int]):
            name, i = key
            stamp, staged = todo[i]
            state = {}
            prev = [j for (n, j) in tasks if n == name and j < i]
            state[name] = version_of(name, max(prev)) if prev else published.get(name)
            if name == cal:
                c = self.spec.calendar
                dates = staged[c.name] if c.name in staged else staged[c.source]
                return self._extend_calendar(stamp, attempt, dates, state[name]), None, None
            for p in self.spec.entity(name).parents():
                state[p] = version_of(p, i)
            if state[name] is None:
                state.pop(name)
            ts = load_ts_literal(stamp)
            v, rej_path, rej_rows, batch = self._merge_entity(self.spec.entity(name), stamp, attempt, ts, staged, state)
            batch.release()
            return v, rej_path, rej_rows

        recorded = 0
        running: dict = {}
        pending = dict(tasks)
        with ThreadPoolExecutor(max_workers=max(4, len(per_load[0]))) as pool:
            while pending or running:
                ready = [k for k, deps in pending.items() if all(d in results for d in deps)]
                for k in sorted(ready, key=lambda k: (k[1], k[0])):
                    running[pool.submit(run, k)] = k
                    del pending[k]
                finished, _ = wait(list(running), return_when=FIRST_COMPLETED)
                for f in finished:
                    k = running.pop(f)
                    try:
                        results[k] = f.result()
                    except BaseException:
                        for other in running:
                            other.cancel()
                        wait(list(running))
                        raise
                while recorded < len(todo) and all((n, recorded) in results for n in per_load[recorded]):
                    stamp = todo[recorded][0]
                    entries = []
                    for n in per_load[recorded]:
                        v, rej_path, rej_rows = results[(n, recorded)]
                        if v is None:
                            continue
                        entries.append(self._entry(n, stamp, v))
                        if rej_path is not None:
                            entries.append({"step": REJECTS_STEP, "source": n, "load_date": stamp,
                                            "record_count": rej_rows, "db_table": None, "path": rej_path})
                    self.manifest.append([*entries, *self._merged_entries(*todo[recorded])])
                    recorded += 1

    def apply_load(
        self,
        stamp: str,
        staged: Mapping[str, DataFrame],
        *,
        stop_after: int | None = None,
        only: Sequence[str] | None = None,
    ) -> dict[str, Version]:
        """Merge one load into every table whose source it carries; publish all or nothing.

        ``staged`` maps source names to staged rows.  An entry under the
        calendar's name, if present, gives the load's dates for the calendar
        (all raw rows, not only staged ones); otherwise the calendar source's
        staged rows are used.
        """
        attempt = uuid.uuid4().hex[:12]
        state = self.versions()
        ts = load_ts_literal(stamp)
        entries: list[dict] = []
        if self.max_missing_share is not None and only is None:
            staged, entries = self._compare(stamp, staged, state)
        written = 0
        cached: list[DataFrame] = []
        lock = threading.Lock()
        try:
            levels = self._levels(staged, only)
            for level in levels:
                if stop_after is not None and written >= stop_after:
                    raise LoadStopped(f"stopped before {level} of load {stamp}")
                if stop_after is not None:
                    level = level[: stop_after - written]
                parents_state = dict(state)

                def run(name: str):
                    if self.spec.calendar and name == self.spec.calendar.name:
                        cal = self.spec.calendar
                        cal_src = staged[cal.name] if cal.name in staged else staged[cal.source]
                        return name, self._extend_calendar(stamp, attempt, cal_src, parents_state.get(name)), None
                    entity = self.spec.entity(name)
                    out = self._merge_entity(entity, stamp, attempt, ts, staged, parents_state)
                    with lock:
                        cached.append(out[3])
                    return name, out[0], out[1:3]

                with ThreadPoolExecutor(max_workers=max(1, len(level))) as pool:
                    results = list(pool.map(run, level))
                for name, v, rej in results:
                    written += 1
                    if v is None:
                        continue
                    state[name] = v
                    entries.append(self._entry(name, stamp, v))
                    if rej is not None:
                        entries.append(
                            {
                                "step": REJECTS_STEP,
                                "source": name,
                                "load_date": stamp,
                                "record_count": rej[1],
                                "db_table": None,
                                "path": rej[0],
                            }
                        )
            if stop_after is not None and written >= stop_after:
                raise LoadStopped(f"stopped before recording load {stamp}")
            # Some tables alone don't make a source's load complete.
            self.manifest.append([*entries, *(self._merged_entries(stamp, staged) if only is None else ())])
        finally:
            for b in cached:
                b.release()
        return state

    def _levels(self, staged: Mapping[str, DataFrame], only: Sequence[str] | None) -> list[list[str]]:
        """Tables of this load grouped so that each group depends only on earlier groups.

        Tables in one group are merged concurrently: they are separate Spark
        jobs that share the cluster, which keeps small dimensions from
        queueing behind each other.
        """
        cal = self.spec.calendar
        wanted = []
        if cal and (cal.source in staged or cal.name in staged):
            wanted.append(cal.name)
        wanted += [n for n in self.spec.load_order() if self.spec.entity(n).source in staged]
        if only is not None:
            wanted = [n for n in wanted if n in only]
        depth: dict[str, int] = {}
        for n in ([cal.name] if cal else []) + self.spec.load_order():
            parents = self.spec.entity(n).parents() if not (cal and n == cal.name) else set()
            depth[n] = 1 + max((depth[p] for p in parents if p in depth), default=-1)
        levels: dict[int, list[str]] = {}
        for n in wanted:
            levels.setdefault(depth[n], []).append(n)
        return [levels[d] for d in sorted(levels)]

    def _entry(self, name: str, stamp: str, v: Version) -> dict:
        return {
            "step": STEP,
            "source": name,
            "load_date": stamp,
            "record_count": v.rows,
            "db_table": name,
            "path": v.path,
            "max_id": v.max_id,
            "live_rows": v.live_rows,
            "buckets": v.buckets,
        }

    def _path(self, kind: str, name: str, stamp: str, attempt: str) -> str:
        return f"{self.root}/{kind}/{name}/{stamp}-{attempt}"

    def _read(self, v: Version | None) -> DataFrame | None:
        return None if v is None else self.spark.read.parquet(v.path)

    def _extend_calendar(self, stamp: str, attempt: str, staged: DataFrame, cur: Version | None) -> Version | None:
        cal = self.spec.calendar
        span = year_span(staged.where(F.col(cal.date_column).isNotNull()), cal.date_column)
        stored = self._read(cur)
        if span is None:
            return None
        if stored is not None:
            bounds = stored.agg(F.min("full_date"), F.max("full_date")).first()
            lo, hi = bounds[0], bounds[1]
            if lo is not None and lo <= span[0] and hi >= span[1]:
                return None
            if lo is not None:
                span = (min(span[0], lo), max(span[1], hi))
        df = extend_calendar(stored, self.spark, span[0], span[1]).select(*CALENDAR_COLUMNS)
        path = self._path("tables", cal.name, stamp, attempt)
        m = write_observed(df, path)
        return Version(path, m["rows"], m["rows"], 0)

    def _empty_parent(self, name: str) -> Parent:
        if self.spec.calendar and name == self.spec.calendar.name:
            return Parent(self.spark.createDataFrame([], "date_id int"), "date_id", 0)
        parent = self.spec.entity(name)
        kind = resolve_type(self.spec.sources[parent.source].types.get(parent.key.source, "string"))
        fields = [T.StructField(parent.id_col, T.LongType()), T.StructField(parent.key.target, kind)]
        return Parent(self.spark.createDataFrame([], T.StructType(fields)), parent.id_col, 0)

    def _merge_entity(self, entity: Entity, stamp, attempt, ts, staged, state):
        parents = {}
        for p in entity.parents():
            if p in self.external:
                parents[p] = self.external[p](stamp)
                continue
            if p not in state:  # nothing to refer to yet: a required reference rejects its row
                parents[p] = self._empty_parent(p)
                continue
            pid = "date_id" if self.spec.calendar and p == self.spec.calendar.name else self.spec.entity(p).id_col
            parents[p] = Parent(self.open(p, state[p]), pid, state[p].rows)
        cur = state.get(entity.name)
        # A table keeps the bucket count it was first written with.
        buckets = None
        if entity.kind == "entity":
            wanted = self.buckets.get(entity.name) if isinstance(self.buckets, Mapping) else self.buckets
            buckets = cur.buckets if cur is not None and cur.buckets else wanted
        batch = prepare_batch(entity, staged[entity.source], parents, stamp, self.broadcast_rows, buckets)
        accepted = batch.accepted
        key = entity.key.target
        attrs = entity.attribute_columns()
        if cur is None:
            fields = [T.StructField(entity.id_col, T.LongType())]
            fields += [accepted.schema[key]] + [accepted.schema[a] for a in attrs]
            fields += [T.StructField(c, T.TimestampType()) for c in AUDIT_COLUMNS]
            target = self.spark.createDataFrame([], T.StructType(fields))
            max_id = 0
        else:
            target = self.open(entity.name, cur)
            max_id = cur.max_id
        merged = merge_snapshot(
            target,
            accepted,
            key=key,
            attributes=attrs,
            id_col=entity.id_col,
            load_ts=ts,
            max_id=max_id,
            rejected_keys=batch.rejected_keys,
            delete_missing=self.delete_missing,
            partitions=buckets,
        )
        order = list(self.spec.column_order.get(entity.name, ())) or [entity.id_col, key, *attrs]
        merged = merged.select(*order, *AUDIT_COLUMNS)
        if cur is not None:
            # Type check before anything is written: a version keeps its table's schema.
            was = [(f.name, f.dataType) for f in target.schema.fields]
            now = [(f.name, f.dataType) for f in merged.schema.fields]
            if was != now:
                raise LoadCheckError(f"{entity.name}: schema changed from {was} to {now}")
        required = [entity.id_col, key, "created_at"]
        required += [a.target for a in entity.attributes if a.required]
        required += [lk.target for lk in entity.lookups if lk.required]
        required += [e.target for e in entity.expressions if e.required]
        metrics = {
            "live_rows": F.count_if(F.col("deleted_at").isNull()),
            "max_id": F.max(entity.id_col),
            "min_id": F.min(entity.id_col),
            "id_sum": F.sum(F.col(entity.id_col).cast("decimal(38,0)")),
            "id_squares": F.sum(F.col(entity.id_col).cast("decimal(19,0)") * F.col(entity.id_col).cast("decimal(19,0)")),
            "null_required": F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])),
        }
        path = self._path("tables", entity.name, stamp, attempt)
        rej_path = self._path("rejects", entity.name, stamp, attempt)
        # Facts lie in order of their date, for reports over one year.
        dated = [e.target for e in entity.expressions if self.spec.calendar and e.parent == self.spec.calendar.name]
        # The table version and the rejects are independent outputs of one batch.
        with ThreadPoolExecutor(max_workers=2) as pool:
            rejected = pool.submit(write_observed, batch.rejects, rej_path)
            if buckets:
                m = write_observed(merged, path, metrics, bucket_by=(buckets, key), table=_table_name(path),
                                   sort_by=dated[0] if dated else None)
            else:
                m = write_observed(merged, path, metrics)
            r = rejected.result()
        if m["null_required"]:
            raise LoadCheckError(f"{entity.name}: {m['null_required']} rows with NULL in required columns")
        # Key check: ids are handed out densely and rows are never removed, so
        # n rows hold exactly 1 to n.  Their number, sum and sum of squares show
        # a repeat or a gap without another pass over the table.
        n = m["rows"]
        if n and (m["min_id"], m["max_id"], int(m["id_sum"]), int(m["id_squares"])) != (1, n, n * (n + 1) // 2, n * (n + 1) * (2 * n + 1) // 6):
            raise LoadCheckError(f"{entity.name}: the ids of {n} rows are not 1 to {n}")
        v = Version(path, m["rows"], m["live_rows"], max(m["max_id"] or 0, max_id), buckets)
        return v, rej_path, r["rows"], batch
