"""SimHash near-duplicates found with covering locality-sensitive hashing.

``fingerprints`` takes a text's overlapping word shingles, hashes each with
XXH64 and sets a fingerprint bit where over half of the hashes have it.
``linked`` finds the fingerprints that differ in few bits.  Its bit masks are
structured so that none of those pairs is missed: every bit gets a non-zero
vector of r + 1 bits, and for every non-zero vector v one mask keeps the bits
whose vector has an odd overlap with v.  Any r differing bits leave some v
without odd overlaps, so the two fingerprints are equal under that mask and
meet in a bucket.

Equal fingerprints are one row from the start.  A bucket with more than
``DENSE`` fingerprints is divided again by masks of the same kind over the bits
its mask left free, until all buckets are small; no pair is lost by that.
Inside a bucket only the links that hold its groups together are returned.

NULL and blank texts have no shingle and the fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.components import components
from rollbook.session import materialize

#: At least 256, so that a larger bucket has 8 free bits or more and every further mask fixes some of them.
DENSE = 2000
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of one text, as a signed integer."""
    # On bytes, lower() changes A-Z only and split() parts at the six ASCII white-space characters.
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    whole = b" ".join(parts)
    stops = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    last = stops[shingle - 1:] if len(parts) >= shingle else stops[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(whole[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())], dtype=">u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(t, shingle) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, dtype=np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fingerprint long")


@lru_cache(maxsize=None)
def covering_masks(distance: int, fixed: int = 0) -> tuple[int, ...]:
    """Masks over the bits outside ``fixed``, each joined with ``fixed``; see the module's text."""
    free = [b for b in range(64) if not fixed >> b & 1]
    vectors = 2 ** (distance + 1) - 1
    return tuple(
        fixed | sum(1 << b for k, b in enumerate(free) if ((k % vectors + 1) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    )


def _buckets(rows: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint once per mask: bucket (a hash of mask and kept bits), mask, fp."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fixed, part in batch.groupby("mask"):
                for mask in covering_masks(distance, int(fixed) % 2**64):
                    m = np.uint64(mask).astype(np.int64)
                    yield pd.DataFrame({"kept": part["fp"] & m, "mask": m, "fp": part["fp"]})

    return rows.select("mask", "fp").mapInPandas(run, "kept long, mask long, fp long").select(
        F.xxhash64("mask", "kept").alias("bucket"), "mask", "fp"
    )


def _local_links(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Within one bucket: every linked fingerprint and the first one of its group."""
    near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= distance
    label = np.arange(len(fps))
    while True:
        low = np.where(near, label[None, :], len(fps)).min(axis=1)
        low = np.minimum(low, low[low])
        if (low == label).all():
            break
        label = low
    moved = label != np.arange(len(fps))
    return fps[moved], fps[label[moved]]


def linked(fps: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that join all fingerprints within the distance, from distinct values in column fp."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"bucket": [], "fp": []}, dtype=np.int64)

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            bucket, fp = rows["bucket"].to_numpy(), rows["fp"].to_numpy().view(np.uint64)
            cuts = np.concatenate(([0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(rows)]))
            found = [_local_links(fp[a:b], distance) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
            ends = [np.concatenate(x).view(np.int64) for x in zip(*found)] or [np.empty(0, np.int64)] * 2
            return pd.DataFrame({"a": ends[0], "b": ends[1]})

        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True)
            whole = rows["bucket"] != rows["bucket"].iloc[-1]  # the last bucket may go on in the next batch
            held = rows[~whole]
            if whole.any():
                yield links(rows[whole])
        if len(held):
            yield links(held)

    found = None
    rows = fps.select(F.lit(0).cast("long").alias("mask"), "fp")
    while True:
        rows = materialize(_buckets(rows, distance), "buckets")
        sizes = rows.groupBy("bucket").count().where("count > 1")
        shared = materialize(rows.join(sizes, "bucket"), "shared")
        small = shared.where(F.col("count") <= DENSE).select("bucket", "fp")
        links = small.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(run, "a long, b long")
        links = materialize(links.distinct(), "links")
        found = links if found is None else found.union(links)
        rows = shared.where(F.col("count") > DENSE)
        if rows.isEmpty():
            return found


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest doc_id reachable over links."""
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    classes = materialize(
        prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first")), "classes"
    )
    groups = components(linked(classes.select("fp"), distance)).withColumnRenamed("node", "fp")
    members = classes.join(groups, "fp", "left").withColumn("group", F.coalesce("component", "fp"))
    lowest = members.groupBy("group").agg(F.min("first").alias("component_id"))
    named = members.join(lowest, "group").select(F.col("fp").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns.

    Repeated rows leave one.  A row without an id can't stand for a group, so
    such rows stay unless they repeat each other exactly or a group has ids.
    """
    groups = near_duplicates(docs, shingle, distance)
    stay = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")).distinct()
    kept = docs.join(stay, docs["doc_id"].eqNullSafe(stay["_id"]), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(*docs.columns)
