"""URL filters: rules by host, and a tree of path templates for all other URLs.

For each host the tree grows one path segment at a time.  A branch with at
least ``SUPPORT`` URLs stays by its name if its labels set it apart from its
parent; rare segments, such as numbers and titles, and branches that are
statistically alike become one wildcard.  A folder with labels never joins
siblings that have none, however small it is, as its labels say nothing about
them; single pages do, so that a folder's pages can be judged by the labelled
ones among them.  Below a branch with less than ``SUPPORT`` URLs the
rest of a path is ``**``.  A template is rejected when more than ``COVERED`` of
its paths have labels and its share of bad ones, smoothed by the share over all
URLs, reaches ``PURITY``.

URLs are grouped by host and path before anything else, and every level is a
plain aggregate.  NULL URLs and
those without ``://`` have an empty host and path and are judged like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.words import set_apart
from rollbook.session import materialize

SUPPORT, PURITY, PRIOR, COVERED = 20, 0.8, 2.0, 0.5
#: Two branches differ if their shares of bad labels lie this many standard errors apart.
APART = 3.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first ``://`` with A-Z in lower case, and the path up to ``?`` or ``#``."""
    after = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, "(?s)^.*?://(.*)$", "$1"))
    host = F.regexp_extract(after, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL.

    A rule is a host, a slash and the start of a path; it also fits subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def templates(labelled: DataFrame) -> DataFrame:
    """Template and verdict of every host and path.

    ``labelled`` has host, path and bad (1, 0 or NULL for unknown).  Returns
    host, path, template and rejected, one row per host and path.
    """
    paths = labelled.groupBy("host", "path").agg(
        F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"), F.count("bad").cast("double").alias("known")
    )
    open_paths = materialize(
        paths.select("host", "path", "bad", "known", F.split(F.regexp_replace("path", "^/", ""), "/").alias("rest"),
                     F.lit("").alias("template")),
        "paths",
    )
    done = []
    while True:
        # Counts of each branch and of the branches together, over different paths.
        branch = open_paths.groupBy("host", "template", F.get("rest", F.lit(0)).alias("segment")).agg(
            F.count("*").alias("n"), F.sum("bad").alias("b"), F.sum("known").alias("k"), F.max(F.size("rest")).alias("depth")
        )
        parent = branch.groupBy("host", "template").agg(
            F.sum("n").alias("pn"), F.sum("b").alias("pb"), F.sum("k").alias("pk"), F.min("k").alias("least")
        )
        share = F.try_divide("pb", "pk")
        apart = F.abs(F.try_divide("b", "k") - share) > F.lit(APART) * F.sqrt(F.try_divide(share * (1 - share), F.col("k")))
        named = (F.col("n") >= SUPPORT) & (F.col("k") > 0) & (F.col("pk") > 0)
        # Labels against none at all set a folder of any size apart as well.
        alone = (F.col("depth") > 1) & (F.col("k") > 0) & (F.col("least") == 0)
        own_name = (named & F.coalesce(apart, F.lit(False))) | alone
        marks = branch.join(parent, ["host", "template"]).select(
            "host", "template", "segment",
            F.when(own_name, F.col("segment")).otherwise("*").alias("mark"),
            ((F.col("pn") < SUPPORT) & ~own_name).alias("small"),
        )
        grown = open_paths.withColumn("segment", F.get("rest", F.lit(0))).join(marks, ["host", "template", "segment"])
        grown = materialize(
            grown.select(
                "host", "path", "bad", "known",
                F.when(F.col("small"), F.array().cast("array<string>")).otherwise(F.slice("rest", F.lit(2), F.greatest(F.size("rest") - 1, F.lit(0)))).alias("rest"),
                F.concat("template", F.lit("/"), F.when(F.col("small"), "**").otherwise(F.col("mark"))).alias("template"),
            ),
            "templates",
        )
        done.append(grown.where(F.size("rest") == 0).select("host", "path", "bad", "known", "template"))
        open_paths = grown.where(F.size("rest") > 0)
        if open_paths.isEmpty():
            break
    leaves = done[0]
    for part in done[1:]:
        leaves = leaves.unionByName(part)
    total = paths.agg(F.sum("bad"), F.sum("known")).first()
    usual = total[0] / total[1] if total[1] else 0.0
    stats = leaves.groupBy("host", "template").agg(
        F.count("*").alias("n"), F.sum("bad").alias("b"), F.sum((F.col("known") > 0).cast("int")).alias("covered"),
        F.sum("known").alias("k"),
    )
    smoothed = (F.col("b") + F.lit(PRIOR * usual)) / (F.col("k") + F.lit(PRIOR))
    rejected = stats.select("host", "template", ((F.col("covered") > F.lit(COVERED) * F.col("n")) & (smoothed >= PURITY)).alias("rejected"))
    return leaves.join(rejected, ["host", "template"]).select("host", "path", "template", "rejected")


def judge(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Add host, path, rule, template and verdict (allow or block) to every row.

    ``rules`` maps rules to verdicts.  They decide the URLs they fit and are the
    labels from which the templates of the others are judged.  Repeated rows are
    judged alike.  A column that already has the name of a result stays, with
    ``given_`` before it.
    """
    pages = set_apart(pages, ("host", "path", "rule", "template", "verdict"))
    host, path = host_and_path(F.col(url))
    split_up = pages.withColumns({"host": host, "path": path})
    ruled = split_up.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    says = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        says = F.when(F.col("rule") == rule, verdict).otherwise(says)
    judged = ruled.withColumn("_says", says)
    found = templates(judged.select("host", "path", (F.col("_says") == "block").cast("int").alias("bad")))
    return judged.join(found, ["host", "path"]).select(
        *pages.columns, "host", "path", "rule", "template",
        F.coalesce("_says", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
    )
