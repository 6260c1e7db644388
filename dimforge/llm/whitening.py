"""Whiten embeddings: project them on their principal components, each scaled to unit variance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.blocks import fresh, summed
from dimforge.llm.storage import stored

# Entries count in steps of 1 / STEPS, so that sums over any order of rows are the same.
STEPS = 256


def eigenvectors(matrix: np.ndarray, passes: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    A solve in 32 bits gives the first guess.  Each pass then corrects all
    vectors at once by matrix products in extended precision (the iteration of
    Ogita and Aishima), which doubles the right digits.  Where eigenvalues are
    closer than the error of the pass, the correction is undefined: those
    vectors are set apart by a solve of their own small matrix, shifted by
    their mean so that small differences keep their digits.
    """
    size = float(np.abs(matrix).max(initial=0))
    if size == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix.astype(np.longdouble) / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    norm = lambda m: np.sqrt((m * m).sum())
    eye, last = np.eye(len(a), dtype=np.longdouble), np.inf
    for _ in range(passes):
        skew, turned = eye - x.T @ x, x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(skew))
        error = 2 * (norm(turned - np.diag(values)) + norm(a) * norm(skew))
        if not error < last / 2:
            break
        last = error
        order = np.argsort(-values, kind="stable")
        x, skew, turned, values = x[:, order], skew[order][:, order], turned[order][:, order], values[order]
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= error
        x = x + x @ np.where(near, skew / 2, (turned + values * skew) / np.where(near, 1, gap))
        for group in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > error) + 1):
            if len(group) > 1:
                own = x[:, group]
                inner = own.T @ (a @ own - values[group].mean() * own)
                spread = float(np.abs(inner).max())
                if spread > 0:
                    x[:, group] = own @ np.linalg.eigh((inner + inner.T).astype(float) / spread)[1][:, ::-1]
    # Vectors of close eigenvalues may still lean towards each other; each step squares what is left of that.
    for _ in range(4):
        x = x + x @ (eye - x.T @ x) / 2
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float) * size, x[:, order].astype(float)


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _whole(vector: Column) -> Column:
    """Does ``vector`` exist, with finite entries only?"""
    return vector.isNotNull() & F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """``rows`` with their whitened vectors, and how well the components fit.

    Added columns: ``whitened`` (array<double>, one entry for each of the first
    ``components``), ``deviation`` (long: n squared times the squared distance
    from the mean, in steps of 1/256), ``n`` (distinct vectors), ``explained``
    (array<double>: each component's share of the variance) and
    ``identity_error`` (largest entry of the whitened covariance minus the
    identity).  Names that are taken get a leading underscore.

    Entries are rounded down to steps of 1/256.  Mean and covariance count each
    distinct vector once, so a vector with many copies weighs no more than
    others.  Rows are left out if the vector is null or has an entry that is
    null, NaN or infinite.  Shorter vectors are filled up with zeros.  A
    component without variance gives null, and so does a deviation beyond 64
    bits.  No rows give no rows.
    """
    entries = F.col(f"`{vector}`")
    kept = rows.filter(_whole(entries))
    width = kept.agg(F.max(F.size(entries))).first()[0] or 0
    names = fresh(rows.columns, "x", "found", "whitened", "deviation", "n", "explained", "identity_error")
    x, found, *added = names
    steps = F.transform(entries, lambda e: F.floor(e.cast("double") * STEPS))
    framed = kept.withColumn(x, F.concat(steps, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(entries))))
    distinct = stored(framed.select(F.col(x).alias("x")).distinct(), "vectors")
    over = lambda cells, kind="double": summed(distinct, lambda batch: cells(_rows(batch["x"], width)).ravel(), kind)
    sums = over(lambda m: np.append(m.sum(axis=0), len(m)), "bigint") if width else []
    n, sums = (int(sums[-1]), np.array(sums[:-1], np.int64)) if sums else (distinct.count(), np.zeros(0, np.int64))
    mean = sums / max(n, 1)

    def products(m: np.ndarray) -> np.ndarray:
        centred = m - mean
        return centred.T @ centred

    cells = over(products) if width and n else np.zeros(width * width)
    covariance = np.array(cells, float).reshape(width, width) / max(n, 1)
    values, vectors = eigenvectors(covariance)
    total, most = float(np.trace(covariance)), min(components, width)
    some = values[:most] > total * 1e-14
    scaled = vectors[:, :most] / np.sqrt(np.where(some, values[:most], 1))

    def spread(m: np.ndarray) -> np.ndarray:
        z = (m - mean) @ scaled[:, some]
        return z.T @ z

    error = 0.0
    if some.any():
        again = np.array(over(spread)).reshape(some.sum(), -1) / n
        error = float(np.abs(again - np.eye(len(again))).max())

    @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def project(column: pa.Array) -> pa.Array:
        m = _rows(column, width) if width else np.zeros((len(column), 0), np.int64)
        centred = m - mean
        z = centred @ scaled
        # Products that pass 64 bits on the way cancel out again, as long as the sum itself fits.
        away = m * n - sums
        large = (centred * centred).sum(axis=1) * float(n) ** 2 >= 2.0**63
        flat = pa.array(z.ravel(), mask=np.tile(~some, len(m)))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(m) + 1, dtype=np.int32) * most), flat)
        return pa.StructArray.from_arrays([lists, pa.array((away * away).sum(axis=1), mask=large)], ["whitened", "deviation"])

    shares = F.array(*[F.lit(float(v) / total if total > 0 else 0.0) for v in values[:most]]).cast("array<double>")
    return framed.withColumn(found, project(x)).select(
        *[F.col(f"`{c}`") for c in rows.columns], F.col(found)["whitened"].alias(added[0]), F.col(found)["deviation"].alias(added[1]),
        F.lit(n).cast("long").alias(added[2]), shares.alias(added[3]), F.lit(error).alias(added[4]),
    )


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every vector of ``embeddings``, one row each."""
    white = whiten(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
    each = white.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error",
    )
