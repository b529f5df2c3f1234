"""Least-squares fits from sums of products. Tasks add these up, so rows never
meet in one place; the driver solves systems whose size does not grow with them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALMOST_ZERO = 1e-10  # smallest eigenvalue of a correlation matrix that still counts


def period_effects(rows: DataFrame, group: str, period: str, value: str) -> DataFrame:
    """``period``, ``groups`` (how many have it) and ``effect``: every value is taken as
    its group's offset plus its period's effect, with the least squared error.

    So a group that starts late does not shift the series. The effects of
    periods that share groups, directly or by a chain, average 0. None of the
    three columns may be NULL. Memory goes with the square of the number of periods."""
    cells = rows.groupBy(group, period).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    known = cells.groupBy(period).agg(F.count(F.lit(1)).alias("groups")).orderBy(period).collect()
    periods = np.array([r[period] for r in known], np.int64)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, sums = np.zeros((len(periods), len(periods))), np.zeros(len(periods))
        for batch in batches:
            for own in batch.column("cells").to_pylist():
                at = np.searchsorted(periods, [c[period] for c in own])
                n, total = (np.array([c[name] for c in own], float) for name in ("n", "total"))
                weights[at, at] += n
                weights[np.ix_(at, at)] -= np.outer(n, n) / n.sum()
                sums[at] += total - n * total.sum() / n.sum()
        a, b = np.nonzero(weights)
        every = np.arange(len(periods))
        columns = [np.concatenate(c) for c in ((a, every), (b, np.full(len(periods), -1)), (weights[a, b], sums))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "w"])

    by_group = cells.groupBy(group).agg(F.collect_list(F.struct(period, "n", "total")).alias("cells")).select("cells")
    parts = by_group.mapInArrow(add_up, "a long, b long, w double").groupBy("a", "b").agg(F.sum("w").alias("w")).collect()
    weights, sums = np.zeros((len(periods), len(periods))), np.zeros(len(periods))
    for a, b, w in parts:
        if b < 0:
            sums[a] = w
        else:
            weights[a, b] = w
    linked = ((weights != 0) | np.eye(len(periods), dtype=bool)).astype(float)
    while ((further := (linked @ linked > 0).astype(float)) != linked).any():
        linked = further
    effects = np.linalg.solve(weights + linked, sums)  # the added part only fixes each linked set's level
    effects -= linked @ effects / linked.sum(axis=1)
    kind = rows.schema[period].dataType.simpleString()
    found = [(r[period], r["groups"], float(e)) for r, e in zip(known, effects)]
    return rows.sparkSession.createDataFrame(found, f"`{period}` {kind}, groups long, effect double")


def _fit(sums: np.ndarray) -> np.ndarray | None:
    """Intercept and slopes from the sums of products of (1, target, factors), or
    None if no single solution is best."""
    if sums[0, 0] < 1 or not np.isfinite(sums).all():
        return None
    means = sums[0, 1:] / sums[0, 0]
    spread = sums[1:, 1:] / sums[0, 0] - np.outer(means, means)
    variance = np.diag(spread)[1:]
    if (variance < 1e-12).any():
        return None
    size = np.sqrt(variance)
    related = spread[1:, 1:] / np.outer(size, size)
    if np.linalg.eigvalsh(related)[0] < ALMOST_ZERO:
        return None
    slopes = np.linalg.solve(related, spread[1:, 0] / size) / size
    return np.append(means[0] - slopes @ means[1:], slopes)


def linear_fit(rows: DataFrame, target: str, factors: list[str], group: str) -> DataFrame:
    """Predict ``target`` from all ``factors`` at once: one row for the intercept and
    one per factor, with ``n``, ``coefficient``, ``standardized`` (in standard
    deviations) and ``std_error``.

    Rows of one group are alike, so errors come from leaving out one group after
    the other. Rows with a NULL or NaN are not used. A value is NULL if a fit it
    needs has no single solution, or if there is one group only."""
    names = [target, *factors]
    full = rows.select(group, *(F.col(c).cast("double").alias(c) for c in names))
    for c in names:
        full = full.where(F.col(c).isNotNull() & ~F.isnan(c))
    n, *shape = full.agg(F.count(F.lit(1)), *(f(c) for f in (F.avg, F.stddev_pop) for c in names)).first()
    nothing = "term string, n long, coefficient double, standardized double, std_error double"
    terms = ["intercept", *factors]
    if not n:
        return rows.sparkSession.createDataFrame([(t, 0, None, None, None) for t in terms], nothing)
    means, deviations = np.array(shape, float).reshape(2, -1)
    constant = ~(deviations > 1e-12 * np.abs(means))
    scale = np.where(constant, 1.0, deviations)

    scaled = [F.lit(1.0), *((F.col(c) - float(m)) / float(s) for c, m, s in zip(names, means, scale))]
    width = len(scaled)
    upper = np.triu_indices(width)
    products = F.array(*(F.sum(scaled[i] * scaled[j]) for i, j in zip(*upper))).alias("sums")
    by_group = full.groupBy(group).agg(products).select("sums")
    groups, *total = by_group.agg(F.count(F.lit(1)), *(F.sum(F.col("sums")[i]) for i in range(len(upper[0])))).first()

    def fitted(sums: np.ndarray) -> np.ndarray | None:
        square = np.zeros((width, width))
        square[upper] = square.T[upper] = sums
        found = _fit(square)
        if found is None:
            return None
        slopes = found[1:] * scale[0] / scale[1:]
        return np.append(means[0] + scale[0] * found[0] - slopes @ means[1:], slopes)

    whole = fitted(np.array(total, float))
    if whole is None:
        return rows.sparkSession.createDataFrame([(t, n, None, None, None) for t in terms], nothing)

    def without_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [fitted(np.array(total) - np.array(own)) for own in batch.column("sums").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([None if f is None else (f - whole) ** 2 for f in fits], pa.list_(pa.float64()))], ["squares"])

    squares = by_group.mapInArrow(without_one, "squares array<double>")
    fits, *sums = squares.agg(F.count("squares"), *(F.sum(F.col("squares")[i]) for i in range(len(terms)))).first()
    errors = [float(np.sqrt((groups - 1) / groups * s)) for s in sums] if fits == groups > 1 else [None] * len(terms)
    standardized = [None, *(None if constant[0] else float(c * s / scale[0]) for c, s in zip(whole[1:], scale[1:]))]
    return rows.sparkSession.createDataFrame([(t, n, float(c), z, e) for t, c, z, e in zip(terms, whole, standardized, errors)], nothing)
