"""Removal of repeated passages by prefix-free parsing of the corpus.

A passage is removed where every ``LENGTH`` bytes of it also start earlier in
the corpus (a smaller doc_id, or the same document further left).

Parsing.  A rolling hash over ``CORE`` bytes picks triggers: of the positions
where a core may start inside a LENGTH-byte window, the one with the smallest
hash, the leftmost of equals.  Consecutive windows with the same trigger form a
phrase, so equal windows get equal triggers wherever they stand, and no window
is without one.  The distinct phrases are the dictionary; the phrases of a
document in order are its parse.

Corpus order.  Sorting the parse by core, phrase and position brings equal
phrases together, the earliest first; all later ones are repeats as a whole.
What is left are phrases that differ but share a core, as at the edge of a copied
passage.  Only their suffixes are sorted: each window of such a dictionary
phrase, by the hash of its bytes and its position.  A phrase whose core is
unique in the corpus holds no repeat, so most of a varied corpus never reaches
that second sort.  Strings are compared by 64-bit hashes, phrases by two.

Every sort is spread by content, repeats inside one batch of documents are
decided before the shuffle, and a scan keeps one row of state, so a passage that
a third of all documents share needs no task of its own size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ids import assign_ids
from rollbook.session import materialize

LENGTH, CORE = 100, 48
#: Bytes handled at once; longer texts are parsed piece by piece.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_ROWS = "core long, phrase long, doc_id long, start long, n int"


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base, of its inverse modulo 2**64, and a random value for each byte."""
    size = PIECE + 2 * LENGTH
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down), np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Rolling hashes of all substrings of a byte array."""

    def __init__(self, data: np.ndarray):
        up, self.down, values = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.down[start] + (stop - start).astype(np.uint64))


def parse(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of a byte array: core hash, phrase hash, first window and number of windows of each."""
    hashes = Hashes(data)
    at = np.arange(len(data) - CORE + 1)
    core = hashes.of(at, at + CORE)
    # The smallest hash in reach of every window, the position breaking ties; spans double until they fill it.
    best, reach, span = (core & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), LENGTH - CORE + 1, 1
    while 2 * span <= reach:
        best, span = np.minimum(best[:-span], best[span:]), 2 * span
    if span < reach:
        best = np.minimum(best[: len(best) - (reach - span)], best[reach - span:])
    trigger = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.concatenate(([0], np.flatnonzero(trigger[1:] != trigger[:-1]) + 1))
    stop = np.concatenate((start[1:], [len(trigger)]))
    return core[trigger[start]], hashes.of(start, stop - 1 + LENGTH), start, stop - start


def _pieces(docs: Iterator[pd.DataFrame]) -> Iterator[list[tuple]]:
    """Groups of (row, bytes, offset) of about PIECE bytes; texts overlap by one window where they are cut."""
    group, held = [], 0
    for batch in docs:
        for row in batch.itertuples(index=False):
            data = np.frombuffer((row.text or "").encode("utf-8", "surrogatepass"), np.uint8)
            for at in range(0, max(1, len(data) - LENGTH + 1), PIECE):
                part = data[at: at + PIECE + LENGTH - 1]
                group.append((row, part, at))
                held += len(part)
                if held >= PIECE:
                    yield group
                    group, held = [], 0
    if group:
        yield group


def _ranges(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of the byte ranges of each document."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    if not len(doc):
        return doc, start, stop
    # Ranges come in order of their start and rarely nest; one that ends earlier than its predecessor stays apart.
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] > stop[:-1])))
    first = np.flatnonzero(new)
    return doc[first], start[first], np.maximum.reduceat(stop, first)


def _removed(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pd.DataFrame:
    """Decided ranges as rows without core and phrase; n is the range's length, negated."""
    doc, start, stop = _ranges(doc, start, stop)
    return pd.DataFrame({"core": _mixed((doc * 31 + start).astype(np.uint64)).view(np.int64), "phrase": 0,
                         "doc_id": doc, "start": start, "n": (start - stop).astype(np.int32)})


def _earliest(core, phrase, doc, start, n) -> Iterator[pd.DataFrame]:
    """Of equal phrases in one batch, the earliest as a candidate; the others as removed ranges."""
    arrays = core, phrase, doc, start, n
    order = np.lexsort((start, doc, phrase, core))
    core, phrase, doc, start, n = (x[order] for x in arrays)
    again = np.concatenate(([False], (core[1:] == core[:-1]) & (phrase[1:] == phrase[:-1])))[: len(core)]
    # Candidates leave in the order they came, document by document, which the shuffle compresses best.
    first = np.sort(order[~again])
    kept = [x[first] for x in arrays]
    yield pd.DataFrame({"core": kept[0].view(np.int64), "phrase": kept[1].view(np.int64), "doc_id": kept[2],
                        "start": kept[3], "n": kept[4].astype(np.int32)})
    if again.any():
        yield _removed(doc[again], start[again], start[again] + n[again] + LENGTH - 1)


def _phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The parse of every document."""
    for group in _pieces(batches):
        found = [(row.doc_id, at, parse(data)) for row, data, at in group if len(data) >= LENGTH]
        if found:
            core, phrase, start, n = (np.concatenate([f[2][k] for f in found]) for k in range(4))
            sizes = [len(f[2][0]) for f in found]
            doc = np.repeat(np.array([f[0] for f in found], np.int64), sizes)
            yield from _earliest(core, phrase, doc, start + np.repeat([f[1] for f in found], sizes), n)


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows of the phrases asked for in each text: core keeps a phrase's windows in one partition."""
    found, held = [], 0

    def flush() -> Iterator[pd.DataFrame]:
        core, window, doc, start = (np.concatenate(x) for x in zip(*found))
        yield from _earliest(core, window, doc, start, np.ones(len(start), np.int32))

    for batch in batches:
        for row in batch.itertuples(index=False):
            data = np.frombuffer(row.text.encode("utf-8", "surrogatepass"), np.uint8)
            asked = np.array([(a["start"], a["n"], a["core"]) for a in row.phrases], np.int64)
            for at in range(0, len(data) - LENGTH + 1, PIECE):
                here = asked[(asked[:, 0] >= at) & (asked[:, 0] < at + PIECE)]
                if not len(here):
                    continue
                n = here[:, 1]
                start = np.repeat(here[:, 0] - at - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
                window = Hashes(data[at: at + PIECE + LENGTH - 1]).of(start, start + LENGTH)
                found.append((np.repeat(here[:, 2], n).view(np.uint64), window, np.full(len(start), row.doc_id, np.int64), start + at))
                held += len(start)
                if held >= PIECE // 2:
                    yield from flush()
                    found, held = [], 0
    if found:
        yield from flush()


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scan rows sorted by core, phrase, doc_id and start.

    Later copies of a phrase become removed ranges.  The earliest copy is
    returned only if its core has other phrases too.
    """
    held, shared = None, False  # the last earliest copy, and whether an earlier phrase had its core
    for batch in batches:
        decided = (batch["n"] < 0).to_numpy()
        if decided.any():
            yield batch[decided]
        rows = batch[~decided]
        if held is not None:
            rows = pd.concat([held, rows], ignore_index=True)
        if not len(rows):
            continue
        core, phrase = rows["core"].to_numpy(), rows["phrase"].to_numpy()
        first = np.concatenate(([True], (core[1:] != core[:-1]) | (phrase[1:] != phrase[:-1])))
        again = rows[~first]
        if len(again):
            start = again["start"].to_numpy()
            yield _removed(again["doc_id"].to_numpy(), start, start + again["n"].to_numpy() + LENGTH - 1)
        kept = rows[first]
        core = kept["core"].to_numpy()
        same = core[1:] == core[:-1]
        before = np.concatenate(([shared], same))
        mixed = before | np.concatenate((same, [False]))
        held, shared = kept.iloc[-1:], bool(before[-1])
        yield kept.iloc[:-1][mixed[:-1]]
    if held is not None and shared:
        yield held


def _in_corpus_order(rows: DataFrame) -> DataFrame:
    return (
        rows.repartition("core").sortWithinPartitions("core", "phrase", "doc_id", "start").mapInPandas(_repeats, _ROWS)
    )


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge each text's removed ranges and cut them out."""
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            data = (row.text or "").encode("utf-8", "surrogatepass")
            spans = [] if row.ranges is None else sorted((r["start"], r["stop"]) for r in row.ranges)
            kept, at, removed, runs = [], 0, 0, 0
            end = -1
            for start, stop in spans:
                if start > end:
                    runs += 1
                    kept.append(data[at:start])
                removed += max(0, stop - max(start, at))
                at = end = max(at, stop)
            kept.append(data[at:])
            out.append((row.doc_id, len(data), removed, runs, b"".join(kept)))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _ids_repeat(docs: DataFrame) -> bool:
    return not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with _row, a number of its own for every row in the order of id and text."""
    return materialize(assign_ids(docs, ["doc_id", "text"], 0, "_row"), "rows")


def _cut_texts(rows: DataFrame) -> DataFrame:
    """_row, n_bytes, n_removed, n_spans and kept of every row; ``rows`` has _row and text."""
    texts = rows.select(F.col("_row").alias("doc_id"), "text")
    by_id = texts.repartition("doc_id")  # the same exchange serves both joins below
    found = materialize(_in_corpus_order(texts.mapInPandas(_phrases, _ROWS)), "phrases")
    asked = found.where("n > 0").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "core")).alias("phrases"))
    suffixes = by_id.join(asked.hint("shuffle_hash"), "doc_id").mapInPandas(_suffixes, _ROWS)
    removed = found.where("n < 0").unionByName(_in_corpus_order(suffixes).where("n < 0"))
    ranges = removed.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", (F.col("start") - F.col("n")).alias("stop"))).alias("ranges")
    )
    return by_id.join(ranges.hint("shuffle_hash"), "doc_id", "left").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumnRenamed("doc_id", "_row")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every repeated passage out of every text.

    ``docs`` has doc_id and text.  Returns one row per row: doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs) and kept, the remaining bytes.  A
    cut may fall inside a character of several bytes.  NULL texts count as
    empty.  Where ids repeat or are NULL, rows are ordered by id and text, so
    the first of several equal rows stays whole.
    """
    if _ids_repeat(docs):
        rows = _numbered(docs.select("doc_id", "text"))
        return rows.select("_row", "doc_id").join(_cut_texts(rows), "_row").drop("_row")
    return _cut_texts(docs.select(F.col("doc_id").cast("long").alias("_row"), "text")).withColumnRenamed("_row", "doc_id")


def digest_kept(cut: DataFrame) -> DataFrame:
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def trim_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; texts that lose every word go.

    Rows that share an id keep texts of their own.  A character cut in half goes
    as a whole, and n_chars, if there is such a column, is counted anew.
    """
    rows = _numbered(docs) if _ids_repeat(docs) else docs.withColumn("_row", F.col("doc_id").cast("long"))
    cut = _cut_texts(rows).where("n_removed > 0").select("_row", F.col("kept").alias("_kept"))
    trimmed = rows.join(cut, "_row", "left")
    text = F.when(F.col("_kept").isNull(), F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("_kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    )
    out = trimmed.withColumn("text", text).where(F.col("_kept").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*docs.columns)
