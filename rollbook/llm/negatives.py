"""Hard negatives by a branch-and-bound scan over vectors stored by dimension.

For every anchor, the nearest rows of its own label are its positives, and the
nearest rows of other labels whose score lies in a window below a positive's
score are its hard negatives.  Scores are inner products of whole numbers, so
every comparison is exact.

Rows lie in blocks of ``BLOCK``, each turned into one column of values a
dimension.  An anchor reads the columns in descending order of its own
components' size.  After every ``STEP`` columns, the least and greatest values of
the unread ones bound each row's score, and rows that can no longer win leave
the candidate set.  What is left at the end has exact scores.

Blocks follow the labels, so most blocks hold no positive of an anchor and are
passed at once, and a label that a third of all rows carry fills more blocks, not
larger ones.  Anchors are sent out ``ANCHORS`` at a time, which bounds what a task and the
driver hold.  Every block returns its best rows for each anchor; these are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.ids import assign_ids
from rollbook.session import materialize

BLOCK, ANCHORS, STEP = 16_384, 16_384, 8
#: Larger components are held at this size, so that every score fits into 64 bits.
LARGEST = 2**28

_FOUND = "anchor long, positive int, row long, id long, score long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """The rows that take part, their components as floor(scale * x)."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    within = lambda x: F.greatest(F.lit(-1.0 * LARGEST), F.least(F.lit(1.0 * LARGEST), x.cast("double") * scale))
    return usable.where(F.size("vector") == (length["n"] if length else 0)).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(within(x)))
    )


class Block:
    """Rows of the table, turned into one array a dimension."""

    def __init__(self, rows: pd.DataFrame):
        self.row, self.id, self.label = (rows[c].to_numpy() for c in ("row", "id", "label"))
        self.columns = np.ascontiguousarray(np.stack(rows["vector"].to_numpy()).T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, wanted: np.ndarray, may_win: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Places of the rows left and their scores.

        ``may_win`` gets the least and the greatest score each row can still
        reach and tells which rows stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(anchor[order] * np.stack([self.low[order], self.high[order]]), axis=0)
        least, most = np.append(ends[:, ::-1].cumsum(axis=1)[:, ::-1], [[0], [0]], axis=1)
        left = np.flatnonzero(wanted)
        score = np.zeros(len(left), np.int64)
        for at in range(0, len(order), STEP):
            for d in order[at: at + STEP]:
                score += anchor[d] * self.columns[d, left]
            done = min(at + STEP, len(order))
            stay = may_win(score + least[done], score + most[done])
            left, score = left[stay], score[stay]
            if not len(left):
                break
        return left, score

    def first(self, left: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k rows with the highest scores, ties by the smaller id."""
        if len(left) > k:
            near = score >= _kth(score, k)
            left, score = left[near], score[near]
        best = np.lexsort((self.row[left], self.id[left], -score))[:k]
        return left[best], score[best]


def _kth(values: np.ndarray, k: int) -> int:
    """The k-th largest value, or one that nothing falls below."""
    return np.partition(values, -k)[-k] if len(values) >= k else np.iinfo(np.int64).min


def nearest_alike(block: Block, anchor, k: int) -> list[tuple]:
    """The k nearest other rows with the anchor's label."""
    alike = (block.label == anchor.label) & (block.row != anchor.row)
    if not alike.any():
        return []
    return [(0, *block.first(*block.scan(anchor.vector, alike, lambda least, most: most >= _kth(least, k)), k))]


def nearest_in_windows(block: Block, anchor, k: int) -> list[tuple]:
    """The k nearest rows of other labels in each of the anchor's score windows."""

    def may_win(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(least), bool)
        for _, low, high in anchor.windows:
            inside = (least >= low) & (most <= high)
            stay |= (most >= max(low, _kth(least[inside], k))) & (least <= high)
        return stay

    left, score = block.scan(anchor.vector, block.label != anchor.label, may_win)
    inside = lambda low, high: (score >= low) & (score <= high)
    return [(n, *block.first(left[inside(a, b)], score[inside(a, b)], k)) for n, a, b in anchor.windows]


def _search(rows: DataFrame, anchors: pd.DataFrame, search: Callable, k: int) -> DataFrame:
    """The k best rows that ``search`` finds in all blocks, for every anchor and positive, with their rank."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        held, out = Block(block), []
        for anchor in anchors.itertuples(index=False):
            for positive, at, score in search(held, anchor, k):
                out.append((np.full(len(at), anchor.row), np.full(len(at), positive), held.row[at], held.id[at], score))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 5
        return pd.DataFrame(dict(zip(("anchor", "positive", "row", "id", "score"), columns)))

    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id", "row")
    found = rows.groupBy("block").applyInPandas(run, _FOUND)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """The hard negatives of every anchor and positive.

    ``table`` has id, label and vector.  A row's score is its inner product with
    the anchor, components taken as floor(scale * x).  ``window`` gives the least
    and greatest score of a negative in percent of the positive's.  Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without id or label, and vectors that are NULL, hold NULL or non-finite
    components or differ in length from most, take no part.  Rows that share
    an id are rows of their own.  Other columns are not read.
    """
    taking_part = whole_vectors(table.select("id", "label", "vector", is_anchor.alias("asks")), scale).select(
        F.col("id").cast("long"), F.col("label").cast("long"), "vector", F.coalesce("asks", F.lit(False)).alias("asks")
    )
    numbered = assign_ids(taking_part, ["label", "id", "vector"], -1, "row")
    rows = materialize(numbered.withColumn("block", F.floor(F.col("row") / BLOCK)), "vectors")
    asking = materialize(assign_ids(rows.where("asks").select("row", "id", "label", "vector"), ["row"], -1, "n"), "anchors")

    result = rows.sparkSession.createDataFrame([], _RESULT)
    for at in range(0, asking.count(), ANCHORS):
        asked = asking.where(F.col("n").between(at, at + ANCHORS - 1)).drop("n")
        anchors = asked.toPandas()
        anchors["vector"] = [np.array(v, np.int64) for v in anchors["vector"]]
        alike = rows.where(F.col("label").isin([int(x) for x in anchors["label"].unique()]))
        near = materialize(_search(alike, anchors, nearest_alike, positives), "positives").select(
            "anchor", F.col("rank").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
        )
        windows: dict[int, list] = {}
        for r in near.collect():  # at most ``positives`` rows an anchor
            low, high = -(-window[0] * r["positive_score"] // 100), window[1] * r["positive_score"] // 100
            if low <= high:
                windows.setdefault(r["anchor"], []).append((r["positive"], low, high))
        anchors = anchors[anchors["row"].isin(list(windows))]
        anchors = anchors.assign(windows=anchors["row"].map(windows))
        found = materialize(_search(rows, anchors, nearest_in_windows, negatives), "negatives")
        named = found.join(near, ["anchor", "positive"]).join(asked.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
        result = result.unionByName(
            named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        )
    return result
