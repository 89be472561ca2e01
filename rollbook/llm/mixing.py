"""Mixing sources to target weights by pivotal dependent rounding.

``source_targets`` shares a budget of words among sources by weight; no source
may exceed ``most`` times its own size, and what it can't use is shared again
among the others.  ``round_copies`` then decides how often each document is
taken.  A source's rate (target / size) leaves every document a fractional
copy probability.  Two documents of a source are paired and words are moved at
random from one to the other until one probability is 0 or 1; the other takes
part in the next pair.  The expected copies stay as they were, and the words
of each pair stay exactly equal, so a source misses its target by less than
one document.

The pairs form a reduction tree: rows are dealt into small blocks by a hash of
their id, each block is folded to one undecided document, and these meet in
fewer blocks on the next level.  A source with a third of all rows is spread
over as many blocks as its size needs, and random draws are hashes of the ids,
so reruns agree.

Documents without words have no share in the targets: they are taken as often
as the whole part of their source's rate.  Rows that share source and id are
one unit and are taken equally often.  NULL is a source, and an id, of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.words import word_count
from rollbook.operators.ids import assign_ids
from rollbook.session import materialize

BLOCK = 64


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: source, source_size, target.

    Sources in code point order, NULL last, take the weights in turn.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = assign_ids(totals, [F.col("source").asc_nulls_last()], start=-1, id_col="_rank")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights)).cast("int"))
    sources = materialize(
        ranked.select("source", "source_size", weight.alias("w"), (F.lit(float(most)) * F.col("source_size")).alias("cap")),
        "sources",
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Words per unit of weight rises as sources reach their cap; only these sums reach the driver.
    rate, full = 0.0, -1
    while True:
        capped = F.col("w") * F.lit(rate) >= F.col("cap")
        row = sources.agg(
            F.sum(F.when(capped, F.col("cap")).otherwise(0.0)).alias("used"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("w"))).alias("open"),
            F.sum(capped.cast("int")).alias("full"),
        ).first()
        if not row["open"] or row["full"] == full:
            break
        rate, full = (budget - row["used"]) / row["open"], row["full"]
    return sources.select("source", "source_size", F.least(F.col("cap"), F.col("w") * F.lit(rate)).alias("target"))


def _uniform(*parts) -> Column:
    """A repeatable draw from [0, 1) for the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _fold(items: Column, level: int, seed: int) -> Column:
    """Pair the block's documents one after another; returns the undecided one and the ids rounded up.

    Each item has id, size (words) and p (its copy probability).
    """

    def pair(a: Column, b: Column) -> Column:
        held, free = a["p"] * a["size"], (1 - a["p"]) * a["size"]
        want, have = (1 - b["p"]) * b["size"], b["p"] * b["size"]
        to_b, to_a = F.least(held, want), F.least(free, have)
        give = _uniform(F.lit(seed), F.lit(level), a["id"], b["id"]) * (to_a + to_b) < to_a
        # Whichever bound is reached first decides that document for good.
        a_done = F.when(give, held <= want).otherwise(free <= have)
        a_up, b_up = ~give, give
        left_p = (
            F.when(a_done & give, b["p"] + held / b["size"])
            .when(a_done, b["p"] - free / b["size"])
            .when(give, a["p"] - want / a["size"])
            .otherwise(a["p"] + have / a["size"])
        )
        up_id = F.when(a_done & a_up, a["id"]).when(~a_done & b_up, b["id"])
        is_up = (a_done & a_up) | (~a_done & b_up)
        return F.struct(
            F.when(a_done, b["id"]).otherwise(a["id"]).alias("id"),
            F.when(a_done, b["size"]).otherwise(a["size"]).alias("size"),
            F.least(F.lit(1.0), F.greatest(F.lit(0.0), left_p)).alias("p"),
            F.when(is_up, F.concat(a["ups"], F.array(up_id))).otherwise(a["ups"]).alias("ups"),
        )

    first = F.get(items, F.lit(0))
    start = F.struct(
        first["id"].alias("id"), first["size"].alias("size"), first["p"].alias("p"),
        F.array().cast("array<bigint>").alias("ups"),
    )
    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), start, pair)


def round_copies(units: DataFrame, seed: int = 7) -> DataFrame:
    """The (source, id) whose fraction is rounded up, from units with source, id, size > 0 and 0 < p < 1."""
    units = materialize(units, "units")
    rows = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    blocks, level, decided = -(-rows // BLOCK), 0, []
    open_rows = units.select("source", "id", "size", "p")
    while rows:
        # The last level has one block for each source.
        # Large documents come first, so that a small one is likely to stay undecided.
        order = F.struct((-F.col("size")).alias("first"), "id", "size", "p")
        folded = (
            open_rows.groupBy("source", F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(blocks)).alias("_block"))
            .agg(F.sort_array(F.collect_list(order)).alias("_items"))
            .select("source", _fold(F.col("_items"), level, seed).alias("_f"))
            .select("source", "_f.*")
        )
        folded = materialize(folded, "folded")
        decided.append(folded.select("source", F.explode("ups").alias("id")))
        open_rows = folded.select("source", "id", "size", "p")
        if blocks == 1:
            # One document per source is left, drawn by its own probability like a pair's.
            decided.append(open_rows.where(_uniform(F.lit(seed), F.lit(-1), "source", "id") < F.col("p")).select("source", "id"))
            break
        blocks, level = -(-blocks // BLOCK), level + 1
    if not decided:
        return units.select("source", "id")
    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    return out


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, source and text.  Returns one row per row of ``docs``:
    doc_id, source, size, source_size, target, copies.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sized")
    targets = source_targets(sized, weights, share, most)
    units = sized.groupBy("source", F.col("doc_id").cast("long").alias("id")).agg(F.sum("size").cast("double").alias("size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    t = targets.withColumn("rate", rate).withColumnRenamed("source", "_source")
    fraction = F.col("rate") - F.floor("rate")
    open_units = (
        units.join(t, units["source"].eqNullSafe(t["_source"]))
        .where((F.col("size") > 0) & (fraction > 0))
        .select("source", "id", "size", fraction.alias("p"))
    )
    ups = round_copies(open_units, seed).select(F.col("source").alias("_up_source"), F.col("id").alias("_up_id"), F.lit(1).alias("_up"))
    return (
        sized.join(t, sized["source"].eqNullSafe(t["_source"]))
        .join(ups, sized["source"].eqNullSafe(F.col("_up_source")) & sized["doc_id"].eqNullSafe(F.col("_up_id")), "left")
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (F.floor("rate") + F.coalesce("_up", F.lit(0))).cast("int").alias("copies"),
        )
    )


def repeat_rows(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its own columns."""
    copies = mix(docs, **settings).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies")
    ).distinct()
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]) & docs["source"].eqNullSafe(copies["_source"]))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*[docs[c] for c in docs.columns])
