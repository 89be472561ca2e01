"""Quality rules kept as a ledger of failure bits.

``measure`` reads each text once and records its measurements.  ``ledger``
evaluates every rule on them and stores one bit per failed rule.  Policies are
named, versioned sets of rules: ``apply_policy`` is a bit test on the stored
mask, so a new policy needs no second look at the texts, and ``ablations``
counts what each rule adds to a policy from the distinct masks alone.

NULL, empty and blank texts have no words and fail ``few_words``.  Rows are
judged one by one, so repeated rows get the same verdict, and other columns
are carried along unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.words import words

WINDOW = 5

#: Rules in the order of their bits: each is a failure condition on the measurements.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}

#: The rules that each policy version applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "basic-1": ("few_words", "repeated_windows"),
    "corpus-1": tuple(RULES),
}

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
)


def policy_mask(policy: str) -> int:
    bits = list(RULES)
    return sum(1 << bits.index(rule) for rule in POLICIES[policy])


def _covered_words(hashes: Column) -> Column:
    """How many words lie in windows that occur at least twice, given the window hashes.

    Equal windows are neighbours once sorted; the positions found are then
    merged from left to right, so a long repetitive text costs a sort, not
    all pairs.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.array(placed),
        F.lit(0),
        lambda _, p: F.aggregate(
            F.sort_array(
                F.filter(
                    F.transform(
                        p,
                        lambda x, k: F.when(
                            (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"]), x["i"]
                        ),
                    ),
                    lambda i: i.isNotNull(),
                )
            ),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct(
                (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")
            ),
            lambda a: a["n"],
        ),
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements (long columns, see MEASURES) to every row.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line;
    ``n_repeat_words`` counts words inside five-word windows that occur twice
    or more in the text, the first occurrence included.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split_up = docs.withColumns(
        {
            "_words": words(F.col(text)),
            "_lines": F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_capitals": F.length(F.regexp_replace(body, "[^A-Z]+", "")).cast("long"),
        }
    )
    hashed = split_up.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.when(
                F.size("_words") >= WINDOW,
                F.transform(
                    F.sequence(F.lit(0), F.size("_words") - WINDOW),
                    lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(WINDOW)]),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        }
    )
    counted = hashed.withColumn(
        "n_repeat_words",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"), _covered_words(F.col("_windows"))
        ).otherwise(F.lit(0)).cast("long"),
    )
    # A generator keeps later filters above it; pushed below, they would repeat every measurement.
    measured = F.inline(F.array(F.struct(*MEASURES)))
    return counted.select(*[counted[c] for c in docs.columns], measured)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failed``, the bit mask of the rules each row fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measure(docs, text).withColumn("failed", mask.cast("long"))


def apply_policy(judged: DataFrame, policy: str) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return judged["failed"].bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(judged: DataFrame) -> DataFrame:
    """What each rule adds to each policy: rows it fails and rows that only it rejects.

    Rows are first counted per distinct mask (at most 2 to the number of
    rules), so nothing but these counts is shuffled.
    """
    pairs = [
        F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"),
                 F.lit(policy_mask(p)).cast("long").alias("mask"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
        for p, rules in POLICIES.items() for r in rules
    ]
    masks = judged.groupBy("failed").agg(F.count("*").alias("n"))
    parts = masks.select("failed", "n", F.inline(F.array(*pairs)))
    broken = F.col("failed").bitwiseAND(F.col("mask"))
    return parts.groupBy("policy", "rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(broken == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
    )


def keep_good(docs: DataFrame, policy: str = "corpus-1", text: str = "text") -> DataFrame:
    """The rows that pass the policy, with their own columns only."""
    # The text goes in under a name of its own, so that columns named like a measurement survive.
    row = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_text"))
    judged = ledger(row, "_text")
    return judged.where(apply_policy(judged, policy)).select("_row.*")
