"""Merge operators against the one-request-at-a-time model."""

import pytest
from pyspark.sql import functions as F
from rollbook.plans.cohorts import merge_then_reupload
from rollbook.schema import FEED_ORIGIN_COLUMNS, STORE_SCHEMAS, STORE_TABLES, TEMPLATE_COLUMNS
from rollbook.store import Store
from tests.conftest import data_dir

TABLES = ("people", "people_emails", "enrollments", "certifications")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def _far_store(spark):
    """Made-up people whose address rows have ids beyond 32 bits."""
    far = 5_000_000_000
    person = lambda i: (i, None, None, f"p{i}@x", None, None, None, None, None, None)
    rows = {
        "people": [person(i) for i in range(1, 5)],
        "people_emails": [(far + i, i, f"p{i}@x", 1) for i in range(1, 5)] + [(far + 9, 2, "alt@x", 0), (far + 8, 2, "old@x", 0)],
    }
    return Store(**{t: spark.createDataFrame(rows.get(t, []), STORE_SCHEMAS[t]) for t in STORE_TABLES})


def _far_emails(rows):
    return sorted((r["id"] - 5_000_000_000, r["person_id"], r["email"], r["is_primary"]) for r in rows.collect())


def _far_pairs(spark):
    return spark.createDataFrame([(1, 1, 2), (2, 3, 1)], "request_id long, keep_id long, drop_id long")


def _far_folder(spark, folder):
    """The made-up store as a folder, with merge requests and an upload that names a dropped address."""
    for name, table in _far_store(spark).tables().items():
        table.write.parquet(f"{folder}/{name}.parquet")
    _far_pairs(spark).write.parquet(f"{folder}/merge_pairs.parquet")
    upload = {"upload_id": "1", "line_no": "1", "received_at": "2024-01-01", "primary_email": "p2@x", "course": "Maps"}
    types = {"upload_id": "long", "line_no": "int", "received_at": "timestamp"}
    names = (*FEED_ORIGIN_COLUMNS, *TEMPLATE_COLUMNS)
    row = [F.lit(upload.get(c)).cast(types.get(c, "string")).alias(c) for c in names]
    spark.range(1).select(*row).write.parquet(f"{folder}/feed_rows.parquet")
    return folder


def test_reupload_after_merge_with_ids_beyond_32_bits(spark, scratch):
    folder = _far_folder(spark, scratch)
    pairs = _far_pairs(spark).filter("request_id = 1")
    pairs.write.mode("overwrite").parquet(f"{folder}/merge_pairs.parquet")
    assert [tuple(r) for r in merge_then_reupload(spark, folder).collect()] == [(1, "p2@x", 5)]
