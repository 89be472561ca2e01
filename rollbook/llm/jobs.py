"""The operators applied to the corpus tables: each job takes (spark, root).

``root`` is the folder (local or remote) that holds the tables as
``<table>.parquet``.  Every job reads its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import (
    language_model,
    licences,
    lines,
    mixing,
    negatives,
    pieces,
    quality,
    repeats,
    simhash,
    url_templates,
    vectors,
    whitening,
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failure bits and the corpus policy's verdict for every document."""
    judged = quality.ledger(read(spark, root, "documents").select("doc_id", "text"))
    basic = quality.apply_policy(judged, "basic-1")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~basic).alias("base_failed"), quality.apply_policy(judged, "corpus-1").alias("kept"), "failed",
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources weigh 3, 1, 2 and share 150% of all words."""
    mixed = mixing.mix(read(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies"
    )


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, up to 3 differing bits."""
    groups = simhash.near_duplicates(read(spark, root, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once bytes under 100-byte strings that occur earlier are cut out."""
    return repeats.digest_kept(repeats.remove_repeats(read(spark, root, "documents").select("doc_id", "text")))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them, chosen by a hash of the id."""
    held_out = "crc32(cast(doc_id AS string)) % 10 = 0"
    scored = language_model.score(read(spark, root, "documents").select("doc_id", "text"), f"NOT ({held_out})")
    return scored.select(
        "doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest other embeddings, by cosine, of every fiftieth one."""
    table = read(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = vectors.nearest(table, F.col("id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, compared with the reference encoder and decoded again."""
    return pieces.encode(read(spark, root, "documents").select("doc_id", "text"), pieces.model_bytes())


#: Hosts and path starts with a fixed verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page, by rule or by its path template."""
    return url_templates.judge(read(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences declared in every document and the licence sentences they were told by."""
    return licences.scan(read(spark, root, "documents").select("doc_id", "text")).drop("text")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the first 16 principal directions, scaled to variance one."""
    table = read(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whitening.whiten(table).withColumnRenamed("id", "vec_id")


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; a seventh of the labels are made wrong."""
    vec_id = F.col("vec_id")
    label = F.when(vec_id % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = read(spark, root, "embeddings").select(vec_id.alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return negatives.hard_negatives(table, F.col("id") % 100 == 0)


def frequent_lines_cut(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once lines of 40 characters or more in 5 documents or more are cut."""
    cut = lines.cut_frequent_lines(read(spark, root, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
