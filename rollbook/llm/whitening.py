"""Whitening of embeddings by singular values of the centred rows.

Every task reduces its centred rows block by block to a small triangular factor
R with R'R equal to their scatter matrix; the factors of all tasks are reduced
the same way in a tree.  The last factor, one row and column for each dimension,
is made bidiagonal by Householder reflections.  Its singular values come from the
differential qd algorithm with shifts, its singular vectors from twisted
factorisations.  Nowhere are squares of the data added up, so directions of
little variance keep their digits.

Each distinct vector counts once in the fit, however many rows hold it.  Components
are whole numbers, so sums and deviations are exact.  The driver and each task hold
matrices of the size of the dimensions and one block of rows, never more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.session import materialize

EPS = np.finfo(float).eps
#: Entries smaller than this part of their neighbours count as zero.
NEGLIGIBLE = 8 * EPS
#: Factors that one task of the reduction tree joins.
FAN_IN = 32


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right transformation P of the bidiagonal form of a square matrix."""
    a, n = r.copy(), len(r)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x / (np.abs(x).max() or 1.0)
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        return v / (np.linalg.norm(v) or 1.0)

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, in falling order, by dqds."""
    q, e = diagonal**2, above**2
    if len(q) and q[0] < q[-1]:
        q, e = q[::-1], e[::-1]  # small values converge at the end
    q, e, found = q.tolist(), e.tolist(), []
    total, shift = 0.0, 0.0
    for _ in range(100 * len(q) + 100):
        while len(q) > 1 and e[-1] <= NEGLIGIBLE**2 * (total + q[-1]):
            found.append(total + q.pop())
            e.pop()
            shift = 0.0
        if len(q) <= 1:
            break
        new_q, new_e, d = [], [], q[0] - shift
        least = d
        for k in range(len(e)):
            top = d + e[k]
            ratio = q[k + 1] / top if top else 0.0
            new_q.append(top)
            new_e.append(e[k] * ratio)
            d = (d * ratio if top else q[k + 1]) - shift
            least = min(least, d)
        new_q.append(d)
        if least < 0 < shift:  # the shift passed the smallest value: step back
            shift = shift / 4 if shift > EPS * (total + q[-1]) else 0.0
            continue
        total += shift
        q, e = new_q, [0.0 if x <= NEGLIGIBLE**2 * total else x for x in new_e]
        # The smallest remainder of a step is near the smallest value; its distance is at most about the last e.
        shift = max(0.0, least - e[-1]) if least > 0 else 0.0
    else:
        raise ArithmeticError("singular values did not converge")
    return np.sort(found + [total + x for x in q])[::-1]


class Twisted:
    """Twisted factorisation N D N' of B'B - value for an upper bidiagonal B without zeros."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        n, d, low = len(diagonal), diagonal**2, above / diagonal[:-1]
        tiny = (EPS * np.abs(diagonal).max()) ** 2
        top, bottom, down, up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
        s, p = np.empty(n), np.empty(n)
        s[0], p[-1] = -value, d[-1] - value
        for i in range(n - 1):  # from the top: stationary qd with shift
            top[i] = (s[i] + d[i]) or tiny
            down[i] = d[i] * low[i] / top[i]
            s[i + 1] = down[i] * low[i] * s[i] - value
        for i in range(n - 2, -1, -1):  # from the bottom: progressive qd with shift
            bottom[i + 1] = (d[i] * low[i] ** 2 + p[i + 1]) or tiny
            ratio = d[i] / bottom[i + 1]
            up[i] = low[i] * ratio
            p[i] = p[i + 1] * ratio - value
        gamma = s + p + value
        # Both halves meet where the pivot is smallest: there the vector is largest.
        self.at = k = int(np.argmin(np.abs(gamma)))
        self.pivots = np.concatenate((top[:k], [gamma[k] or tiny], bottom[k + 1:]))
        self.down, self.up = down, up

    def solve(self, b: np.ndarray) -> np.ndarray:
        k, n, x = self.at, len(b), b.copy()
        for i in range(1, k + 1):
            x[i] -= self.down[i - 1] * x[i - 1]
        for i in range(n - 2, k - 1, -1):
            x[i] -= self.up[i] * x[i + 1]
        return self.back(x / self.pivots)

    def back(self, x: np.ndarray) -> np.ndarray:
        for i in range(self.at - 1, -1, -1):
            x[i] -= self.down[i] * x[i + 1]
        for i in range(self.at, len(x) - 1):
            x[i + 1] -= self.up[i] * x[i]
        return x


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, for squared singular values in falling order."""
    size = np.abs(diagonal).max() if len(diagonal) else 0.0
    diagonal = np.where(np.abs(diagonal) > EPS**2 * size, diagonal, EPS**2 * size)
    found, draw = np.zeros((len(diagonal), len(values))), np.random.default_rng(1)
    for j, value in enumerate(values):
        twisted = Twisted(diagonal, above, value)
        unit = np.zeros(len(diagonal))
        unit[twisted.at] = 1.0
        x = twisted.back(unit)
        # Vectors of values close together must be kept apart.
        near = found[:, :j][:, values[:j] - value < 1e-3 * values[0]]
        for _ in range(3 if near.shape[1] else 0):
            x = x / np.linalg.norm(x)
            rest = x - near @ (near.T @ x)
            if np.linalg.norm(rest) < 0.01:
                rest = draw.normal(size=len(x))
                rest -= near @ (near.T @ rest)
            x = twisted.solve(rest / np.linalg.norm(rest))
            for _ in range(2):
                x = x / np.linalg.norm(x)
                x -= near @ (near.T @ x)
        found[:, j] = x / np.linalg.norm(x)
    return found


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix and their right singular vectors as columns."""
    diagonal, above, right = bidiagonal(r)
    # A superdiagonal entry of no weight splits the matrix; each part has vectors of its own.
    whole = np.abs(above) > NEGLIGIBLE * (np.abs(diagonal[:-1]) + np.abs(diagonal[1:]))
    values, vectors = [], []
    for part in np.split(np.arange(len(diagonal)), np.flatnonzero(~whole) + 1):
        own = squared_singular_values(diagonal[part], above[part[:-1]])[:most]
        placed = np.zeros((len(diagonal), len(own)))
        placed[part] = right_vectors(diagonal[part], above[part[:-1]], own) if len(part) > 1 else 1.0
        values.append(own)
        vectors.append(placed)
    values, vectors = np.concatenate(values), np.concatenate(vectors, axis=1)
    order = np.argsort(-values, kind="stable")[:most]
    return values[order], right @ vectors[:, order]


def whole_vectors(table: DataFrame, scale: int, offset: int) -> DataFrame:
    """id and x = floor(scale * component) + offset of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.select(F.col("id").cast("long"), "vector").where(finite)
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    within = lambda x: F.greatest(F.lit(-(2.0**40)), F.least(F.lit(2.0**40), x.cast("double") * scale))
    return usable.where(F.size("vector") == (length["n"] if length else 0)).select(
        "id", F.transform("vector", lambda x: F.floor(within(x)) + offset).alias("x")
    )


def _stack(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["x"].to_numpy())


def _sums(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of the arrays that ``of`` makes of the vectors of each batch; its length must not depend on the rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = of(_stack(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    summed = rows.select("x").mapInPandas(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in summed.orderBy("at").collect()])


def _triangular(rows: np.ndarray) -> np.ndarray:
    """The square factor R of a QR factorisation."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def scatter_factor(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R with R'R equal to the scatter matrix of the rows around their mean."""
    d = len(sums)

    def leaf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((d, d))
        for batch in batches:
            if len(batch):
                r = _triangular(np.vstack([r, (n * _stack(batch) - sums) / n]))
        yield pd.DataFrame({"r": [r.ravel()]})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        factors = np.concatenate([r.reshape(d, d) for r in group["r"]])
        return pd.DataFrame({"part": group["part"].iloc[:1] // FAN_IN, "r": [_triangular(factors).ravel()]})

    factors = materialize(rows.select("x").mapInPandas(leaf, "r array<double>").withColumn("part", F.spark_partition_id()), "factors")
    while factors.count() > 1:
        factors = materialize(factors.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(join, "part int, r array<double>"), "factors")
    return np.array(factors.first()["r"]).reshape(d, d)


def whiten(table: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Project vectors on their principal directions, scaled to variance one.

    ``table`` has id and vector; other columns are not read.  Components are taken
    as whole numbers floor(scale * x) + offset.  Returns for each row and component
    (from 1, by falling variance) id, component, n (distinct vectors fitted),
    deviation (sum over dimensions of (n * x - sum)^2), whitened, explained (the
    component's share of the variance) and identity_error (the largest absolute
    entry of the whitened vectors' covariance minus the identity).

    Vectors that are NULL, hold NULL or non-finite components or differ in
    length from most take no part.  Repeated rows and rows without an id are
    projected like any other.  Directions without variance have no component,
    so a table with fewer than two distinct vectors gives no rows.  A deviation
    that does not fit into 64 bits is NULL.
    """
    rows = materialize(whole_vectors(table, scale, offset), "vectors")
    fitted = materialize(rows.select("x").distinct(), "distinct-vectors")
    n = fitted.count()
    schema = "id long, deviation long, whitened array<double>"
    directions, explained, error, sums = np.zeros((0, 0)), np.zeros(0), 0.0, np.zeros(0, np.int64)
    if n > 1:
        sums = _sums(fitted, lambda x: x.sum(axis=0), "long")
        r = scatter_factor(fitted, n, sums)
        squares, vectors = principal_directions(r, components)
        real = squares > (100 * EPS * len(r)) ** 2 * squares[0]
        directions = vectors[:, real] / np.sqrt(squares[real] / n)
        explained = squares[real] / (r**2).sum()
        k = len(explained)

        def moments(x: np.ndarray) -> np.ndarray:
            white = (n * x - sums) / n @ directions
            return np.concatenate(((white.T @ white).ravel(), white.sum(axis=0)))

        total = _sums(fitted, moments, "double") / n
        mean = total[k * k:]
        error = float(np.abs(total[: k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(explained):
                off = n * _stack(batch) - sums
                # Whole numbers wrap around, so the sum is right wherever its true value fits.
                fits = (off.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pd.Series((off * off).sum(axis=1), dtype="Int64").where(fits)
                yield pd.DataFrame({"id": batch["id"], "deviation": deviation.array, "whitened": list(off / n @ directions)})

    projected = rows.mapInPandas(project, schema).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(x)) for x in explained]).cast("array<double>")
    return projected.select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
