"""Nearest vectors by cosine through an inverted multi-index.

Each half of the vectors is quantised on its own, so K centroids a half make
K * K cells.  A query walks the pairs of centroids in the order of their summed
distance, taken from a heap, until the cells it passed hold ``reach`` of all
entries; those entries are then ranked by their exact cosine.  The codebooks
are fitted on ``SAMPLE`` vectors at most; every vector is indexed.

Equal vectors are one entry that keeps its k + 1 smallest ids, which is all that
a result can show.  The work for a query is dealt out by first-half centroid,
and crowded centroids are cut into blocks of entries and of queries, so no task
holds more than two such blocks.

Vectors that are NULL, zero, of an unusual length, or hold NULL or non-finite
components take no part.  ``reach`` suits data without clusters, where nearest
vectors are hardly nearer than others; clustered data need far less.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.session import materialize

SAMPLE, MOST_CENTROIDS = 20_000, 64
ENTRY_BLOCK, QUERY_BLOCK = 8192, 2048


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return x[:, : x.shape[1] // 2], x[:, x.shape[1] // 2:]


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ centroids.T + (centroids**2).sum(1)


def fit_codebook(x: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """k-means centroids of the rows of x."""
    centroids = x[np.random.default_rng(1).choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = _distances(x, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        n = np.bincount(nearest, minlength=k)[:, None]
        centroids = np.where(n > 0, sums / np.maximum(n, 1), centroids)
    return centroids


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Cells in the order of first[i] + second[j] until they hold ``wanted`` entries."""
    rows, cols = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, held = [(first[rows[0]] + second[cols[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cells.append((int(rows[i]), int(cols[j])))
        held += sizes[rows[i], cols[j]]
        if j + 1 < len(cols):
            heapq.heappush(heap, (first[rows[i]] + second[cols[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[cols[0]], i + 1, 0))
    return cells


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, reach: float = 0.55) -> DataFrame:
    """The k nearest other rows of every row where is_query holds.

    ``vectors`` has id and vector.  Returns query_id, rank (from 1), id and
    score, the cosine; equal scores go by the smaller id.
    """
    vectors = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks"))
    usable = vectors.where(_usable(F.col("vector")) & F.col("id").isNotNull())
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (length["n"] if length else 0))
    by_id = Window.partitionBy("vector").orderBy("id")
    smallest = usable.select("id", "vector").withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k + 1)
    entries = materialize(
        smallest.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("entry", F.col("ids")[0]),
        "entries",
    )
    asked = usable.where("asks").select(F.col("id").alias("query_id"), "vector").join(entries.select("vector", "entry"), "vector")
    asked = materialize(asked.select("query_id", "entry", "vector"), "asked")

    sample = entries.select("vector").orderBy(F.xxhash64("entry"), "entry").limit(SAMPLE).toPandas()
    if not len(sample):
        return usable.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    n_codes = max(1, min(MOST_CENTROIDS, len(sample) // 16))
    books = [fit_codebook(x, n_codes) for x in _halves(_unit(_stack(sample["vector"])))]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (_distances(x, book).argmin(1) for x, book in zip(_halves(_unit(_stack(batch["vector"]))), books))
                yield pd.DataFrame({"entry": batch["entry"], "vector": batch["vector"], "a": a, "b": b})

    placed = materialize(
        entries.select("entry", "vector").mapInPandas(place, "entry long, vector array<double>, a int, b int"), "placed"
    )
    sizes = np.zeros((n_codes, n_codes), np.int64)
    for row in placed.groupBy("a", "b").count().collect():  # at most one row a cell
        sizes[row["a"], row["b"]] = row["count"]
    wanted = max(reach * sizes.sum(), 4 * (k + 1))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            if len(batch):
                near = [_distances(x, book) for x, book in zip(_halves(_unit(_stack(batch["vector"]))), books)]
                for query, vector, first, second in zip(batch["entry"], batch["vector"], *near):
                    cells: dict[int, list[int]] = {}
                    for a, b in walk(first, second, sizes, wanted):
                        cells.setdefault(a, []).append(b)
                    out += [(query, vector, a, np.array(b, np.int32)) for a, b in cells.items()]
            yield pd.DataFrame(out, columns=["query", "vector", "a", "cells"])

    visits = materialize(
        asked.dropDuplicates(["entry"]).select("entry", "vector").mapInPandas(
            visit, "query long, vector array<double>, a int, cells array<int>"
        ),
        "visits",
    )
    blocks = lambda df, size: {r["a"]: -(-r["count"] // size) for r in df.groupBy("a").count().collect()}
    entry_blocks, query_blocks = blocks(placed, ENTRY_BLOCK), blocks(visits, QUERY_BLOCK)
    count_of = lambda counts: F.coalesce(
        F.get(F.array(*[F.lit(counts.get(c, 1)) for c in range(n_codes)]), F.col("a")), F.lit(1)
    )
    own = lambda key, counts: F.pmod(F.xxhash64(key), count_of(counts)).cast("int")
    every = lambda counts: F.explode(F.sequence(F.lit(0), count_of(counts) - 1))
    left = visits.withColumn("qb", own("query", query_blocks)).withColumn("eb", every(entry_blocks))
    right = placed.withColumn("eb", own("entry", entry_blocks)).withColumn("qb", every(query_blocks))

    def compare(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(entries):
            return pd.DataFrame({"query": [], "entry": [], "score": []})
        q, e = _unit(_stack(queries["vector"])), _unit(_stack(entries["vector"]))
        visited = np.zeros((len(q), n_codes), bool)
        for row, cells in enumerate(queries["cells"]):
            visited[row, cells] = True
        code, take = entries["b"].to_numpy(), min(len(e), k + 1)
        found = []
        for at in range(0, len(q), 256):
            close = np.where(visited[at: at + 256, code], q[at: at + 256] @ e.T, -np.inf)
            # All that may tie with the last place, as this product is rounded otherwise than the exact measure.
            last = np.partition(close, -take, axis=1)[:, -take, None]
            row, col = np.nonzero((close >= last - 1e-9) & (close > -np.inf))
            found.append((row + at, col))
        row, col = (np.concatenate(x) for x in zip(*found))
        # The exact measure on the vectors as given, added up alike for every pair.
        a, b = _stack(queries["vector"])[row], _stack(entries["vector"])[col]
        score = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))
        scored = pd.DataFrame({"query": queries["query"].to_numpy()[row], "entry": entries["entry"].to_numpy()[col], "score": score})
        return scored.sort_values(["query", "score", "entry"], ascending=[True, False, True]).groupby("query").head(k + 1)

    scored = left.groupBy("a", "eb", "qb").cogroup(right.groupBy("a", "eb", "qb")).applyInPandas(
        compare, "query long, entry long, score double"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "entry")
    top = scored.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).drop("_n")
    named = top.join(entries.select("entry", "ids"), "entry").select("query", "score", F.explode("ids").alias("id"))
    # One query vector may stand for many rows; each drops itself from the shared list.
    lists = (
        named.withColumn("_n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
        .where(F.col("_n") <= k + 1)
        .groupBy(F.col("query").alias("entry"))
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))).alias("found"))
    )
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return asked.select("query_id", "entry").join(lists, "entry").select(
        "query_id", F.posexplode(others).alias("_at", "_x")
    ).select("query_id", (F.col("_at") + 1).alias("rank"), F.col("_x.id").alias("id"), (-F.col("_x.far")).alias("score"))
