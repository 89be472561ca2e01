"""CSV files through upload, edit, merge and search, and as a stream."""

import os

import pytest

from rollbook.operators.search import search_people
from rollbook.plans.ingest import rebuild_from_files, upload_files
from rollbook.schema import STORE_SCHEMAS, STORE_TABLES
from rollbook.store import Store, load_store, save_store


def _file(folder, name, text, day):
    """Write a made-up upload, received on the given day of January 2024."""
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    os.utime(path, (1704067200 + 86400 * day,) * 2)
    return path


@pytest.fixture()
def store(spark, scratch):
    root = os.path.join(scratch, "store")
    save_store(Store(**{t: spark.createDataFrame([], STORE_SCHEMAS[t]) for t in STORE_TABLES}), root)
    return root


def _emails(spark, root):
    return sorted(r["primary_email"] for r in load_store(spark, root).people.collect())


def test_rebuild_replaces_the_store_and_prints_counts(spark, scratch, store, capsys):
    upload_files(spark, store, _file(scratch, "old.csv", "primary_email,course\nold@t,Maps\n", 1))
    rebuild_from_files(spark, store, _file(scratch, "all.csv", "primary_email,course\nnew@t,Maps\nn@t,NA\n", 2))
    assert "certifications" in capsys.readouterr().out
    assert "new@t" in _emails(spark, store) and "old@t" not in _emails(spark, store)


def test_a_second_writer_does_not_lose_the_first_ones_work(spark, scratch, store):
    mine = load_store(spark, store)
    upload_files(spark, store, _file(scratch, "a.csv", "primary_email,course\na@t,Maps\n", 1))
    with pytest.raises(Exception, match="already exists"):
        save_store(mine, store)
    assert _emails(spark, store) == ["a@t"]
