"""Declarative description of a warehouse: sources, dimensions and facts.

A spec is plain data.  Validation happens before any data is read: unknown
type names, lookups that name an undeclared table and dependency cycles are
all errors.  Tables are loaded parents first.
"""

from __future__ import annotations

import graphlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import types as T

from dimforge.functions.casts import resolve_type


class SpecError(ValueError):
    """The warehouse spec is inconsistent; raised before any Spark job runs."""


@dataclass(frozen=True)
class Source:
    """A raw extract: its required text columns and the types staging gives it."""

    name: str
    staging_table: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    types: Mapping[str, Any]

    def typed_schema(self) -> dict[str, T.DataType]:
        return {c: resolve_type(t) for c, t in self.types.items()}


@dataclass(frozen=True)
class Attribute:
    """A copied column: source column, target name and checks."""

    source: str
    target: str
    required: bool = False
    max_length: int | None = None
    as_int32: bool = False


@dataclass(frozen=True)
class Lookup:
    """A foreign key found by natural key in a parent table."""

    source: str
    target: str
    parent: str
    parent_key: str
    required: bool = True


@dataclass(frozen=True)
class ExpressionKey:
    """A foreign key computed by a SQL expression, optionally checked against a parent."""

    target: str
    sql: str
    parent: str | None = None
    parent_key: str | None = None
    required: bool = True


@dataclass(frozen=True)
class Calendar:
    """A generated calendar spanning the valid dates of one source column."""

    name: str
    source: str
    date_column: str


@dataclass(frozen=True)
class Entity:
    """A dimension or fact loaded by snapshot merge.

    ``kind`` is 'lookup' for a dimension made of the distinct values of one
    column (``key``), or 'entity' for a keyed row with attributes and lookups.
    """

    name: str
    kind: str
    source: str
    key: Attribute
    id_col: str
    attributes: tuple[Attribute, ...] = ()
    lookups: tuple[Lookup, ...] = ()
    expressions: tuple[ExpressionKey, ...] = ()
    defaults: Mapping[str, Any] = field(default_factory=dict)

    def parents(self) -> set[str]:
        out = {lk.parent for lk in self.lookups}
        out |= {e.parent for e in self.expressions if e.parent}
        return out

    def attribute_columns(self) -> list[str]:
        """Stored columns other than id, key and audit stamps, in table order."""
        if self.kind == "lookup":
            return list(self.defaults)
        cols = []
        for a in self.attributes:
            cols.append(a.target)
        cols += [lk.target for lk in self.lookups]
        cols += [e.target for e in self.expressions]
        return cols


@dataclass(frozen=True)
class WarehouseSpec:
    sources: Mapping[str, Source]
    entities: tuple[Entity, ...]
    calendar: Calendar | None = None
    column_order: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def entity(self, name: str) -> Entity:
        for e in self.entities:
            if e.name == name:
                return e
        raise KeyError(name)

    def table_names(self) -> list[str]:
        names = [self.calendar.name] if self.calendar else []
        return names + self.load_order()

    def validate(self) -> "WarehouseSpec":
        """Check types, references and cycles; return self so calls can chain."""
        for s in self.sources.values():
            for c, t in s.types.items():
                try:
                    resolve_type(t)
                except ValueError as exc:
                    raise SpecError(f"source {s.name}: column {c}: {exc}") from None
                if c not in s.columns:
                    raise SpecError(f"source {s.name}: typed column {c} is not a source column")
            for c in s.required:
                if c not in s.columns:
                    raise SpecError(f"source {s.name}: required column {c} is not a source column")
        declared = {e.name for e in self.entities}
        if len(declared) != len(self.entities):
            raise SpecError("a table is declared twice")
        if self.calendar:
            declared.add(self.calendar.name)
            if self.calendar.source not in self.sources:
                raise SpecError(f"calendar reads undeclared source {self.calendar.source}")
        for e in self.entities:
            if e.kind not in ("lookup", "entity"):
                raise SpecError(f"{e.name}: unknown kind {e.kind!r}")
            if e.source not in self.sources:
                raise SpecError(f"{e.name}: undeclared source {e.source}")
            cols = self.sources[e.source].columns
            used = [e.key.source] + [a.source for a in e.attributes] + [lk.source for lk in e.lookups]
            for c in used:
                if c not in cols:
                    raise SpecError(f"{e.name}: column {c} is not in source {e.source}")
            for p in e.parents():
                if p not in declared:
                    raise SpecError(f"{e.name}: refers to undeclared table {p}")
        self.load_order()
        return self

    def load_order(self) -> list[str]:
        """Entity names, parents before children; a cycle is an error."""
        cal = {self.calendar.name} if self.calendar else set()
        graph = {e.name: e.parents() - cal for e in self.entities}
        try:
            order = list(graphlib.TopologicalSorter(graph).static_order())
        except graphlib.CycleError as exc:
            raise SpecError(f"dependency cycle: {exc.args[1]}") from None
        declared = [e.name for e in self.entities]
        # Stable: among ready tables keep declaration order.
        rank = {n: i for i, n in enumerate(declared)}
        ts = graphlib.TopologicalSorter(graph)
        ts.prepare()
        out: list[str] = []
        while ts.is_active():
            ready = sorted(ts.get_ready(), key=lambda n: rank.get(n, len(rank)))
            for n in ready:
                out.append(n)
                ts.done(n)
        assert set(out) == set(order)
        return out
