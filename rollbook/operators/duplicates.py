"""Suggest duplicate people to merge, learning from past accepted requests.

Candidates come from blocking keys (case-folded address, address local part
with separators removed, name with phone digits, name with country).  Each
block links each member to the smallest id it has not been requested with, so a
block of n people gives at most n links, nobody is left out for an earlier
request, and a large block never turns into all pairs.  Each key's weight
is how often the two people of a past accepted request share it (with add-one
smoothing); a candidate's score combines the weights of all keys the two people
share as independent evidence: 1 - prod(1 - weight).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import clean
from rollbook.store import Store


def _digits(c: Column) -> Column:
    d = F.regexp_replace(c, "[^0-9]", "")
    return F.when(d != "", F.right(d, F.lit(7)))


def block_keys(people: DataFrame) -> DataFrame:
    """(id, key_name, key) rows for every blocking key a person has."""
    email = F.lower(clean("primary_email"))
    local = F.regexp_replace(F.substring_index(email, "@", 1), r"[^\p{L}\p{M}\p{N}]", "")
    name = F.lower(F.concat_ws(" ", clean("first_name"), clean("last_name")))
    has_name = clean("first_name").isNotNull() & clean("last_name").isNotNull()
    keys = F.array(
        F.struct(F.lit("email_ci").alias("key_name"), email.alias("key")),
        F.struct(F.lit("email_local").alias("key_name"), local.alias("key")),
        F.struct(
            F.lit("name_phone").alias("key_name"),
            F.when(has_name, F.concat(name, F.lit("|"), _digits(F.col("primary_phone")))).alias("key"),
        ),
        F.struct(
            F.lit("name_country").alias("key_name"),
            F.when(has_name & clean("country").isNotNull(), F.concat_ws("|", name, F.lower(clean("country")))).alias(
                "key"
            ),
        ),
    )
    return people.select("id", F.inline(keys)).filter(F.col("key").isNotNull() & (F.col("key") != ""))


def key_weights(keys: DataFrame, accepted: DataFrame) -> DataFrame:
    """(key_name, weight): smoothed share of accepted requests whose people share the key."""
    k = keys.select(F.col("id").alias("keep_id"), "key_name", F.col("key").alias("k1"))
    d = keys.select(F.col("id").alias("drop_id"), "key_name", F.col("key").alias("k2"))
    pairs = accepted.select("request_id", "keep_id", "drop_id")
    shared = (
        pairs.join(k, "keep_id")
        .join(d, ["drop_id", "key_name"])
        .filter(F.col("k1") == F.col("k2"))
        .groupBy("key_name")
        .agg(F.count_distinct("request_id").alias("hits"))
    )
    total = accepted.count()
    names = keys.select("key_name").distinct()
    return names.join(shared, "key_name", "left").select(
        "key_name", ((F.coalesce("hits", F.lit(0)) + 1) / F.lit(total + 2)).alias("weight")
    )


def block_links(keys: DataFrame, requested: DataFrame) -> DataFrame:
    """(keep_id, drop_id): each block member with the smallest id of its block it was not requested with."""
    block = ["key_name", "key"]
    seen = requested.select(F.col("keep_id").alias("id"), F.col("drop_id").alias("other"))
    seen = seen.unionByName(seen.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct()
    barred = (
        seen.join(keys, "id")
        .join(keys.withColumnRenamed("id", "other"), ["other", *block])
        .groupBy("id", *block)
        .agg(F.collect_set("other").alias("others"))
    )
    # Someone requested with n others finds a partner among the first n + 2 of the block, if there is one.
    most = barred.agg(F.max(F.size("others"))).first()[0] or 0
    place = F.row_number().over(Window.partitionBy(*block).orderBy("id"))
    first = keys.withColumn("place", place).filter(F.col("place") <= most + 2).groupBy(*block).agg(F.collect_list("id").alias("first"))
    taken = F.array_append(F.coalesce("others", F.array().cast("array<bigint>")), F.col("id"))
    partner = F.array_min(F.array_except("first", taken))
    return (
        keys.join(first.filter(F.size("first") > 1), block)
        .join(barred, ["id", *block], "left")
        .select("id", partner.alias("partner"))
        .filter(F.col("partner").isNotNull())
        .select(F.least("id", "partner").alias("keep_id"), F.greatest("id", "partner").alias("drop_id"))
        .distinct()
    )


def suggest_pairs(store: Store, accepted: DataFrame, requested: DataFrame) -> DataFrame:
    """(keep_id, drop_id, score, keys) for likely duplicates not requested before."""
    keys = block_keys(store.people)
    shared = (
        block_links(keys, requested)
        .join(keys.withColumnRenamed("id", "keep_id"), "keep_id")
        .join(keys.withColumnRenamed("id", "drop_id"), ["drop_id", "key_name", "key"])
    )
    return (
        shared.join(F.broadcast(key_weights(keys, accepted)), "key_name")
        .groupBy("keep_id", "drop_id")
        .agg(
            (1 - F.exp(F.sum(F.log1p(-F.least(F.col("weight"), F.lit(0.999)))))).alias("score"),
            F.sort_array(F.collect_set("key_name")).alias("keys"),
        )
    )
