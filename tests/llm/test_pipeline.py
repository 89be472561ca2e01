"""The whole corpus pipeline on made-up documents with repeated ids, NULLs and extra columns."""

import random

import corpus_pipeline
from rollbook.llm import pieces, repeats
from rollbook.session import materialize


def made_up_text(draw, n=60):
    return " ".join("".join(draw.choice("aeioubdklmnrst") for _ in range(draw.randrange(3, 9))) for _ in range(n))


def test_every_kept_text_comes_from_its_own_row(spark):
    draw = random.Random(1)
    texts = [made_up_text(draw) for _ in range(30)]
    shared = made_up_text(draw, 30)
    rows = [(k // 3, texts[k] + (" " + shared if k % 2 else ""), "en", "ab"[k % 2], 1, f"note {k}") for k in range(30)]
    rows += [(None, made_up_text(draw), "en", "a", 1, "no id"), (None, made_up_text(draw), None, None, None, None)]
    rows += [(50, None, "en", "a", 0, "no text"), (51, "", "en", "a", 0, "empty"), rows[4], rows[4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, kept string")
    own = {}
    for r in rows:
        own.setdefault(r[0], []).append(r[1] or "")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept"]
        for r in docs.collect():
            start = r["text"][:40]  # passages are cut from the end of these texts
            assert any(t.startswith(start) for t in own[r["doc_id"]]), (name, r)
            assert r["kept"] is None or not r["kept"].startswith("note") or texts[int(r["kept"][5:])].startswith(start), (name, r)
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert sorted(r["text"] for r in pieces.decode(coded, pieces.model_bytes()).collect()) == sorted(r["text"] for r in docs.collect())
    assert docs.select("text").distinct().count() == 32  # no clean text is lost


def test_texts_of_one_id_stay_apart(spark):
    draw = random.Random(2)
    a, b, shared = made_up_text(draw), made_up_text(draw), made_up_text(draw, 40)
    rows = [(1, a + " " + shared, 1), (1, b + " " + shared, 2), (0, shared, 3)]
    got = {r["n"]: r["text"] for r in repeats.trim_documents(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()}
    assert got[3] == shared and got[1].startswith(a) and got[2].startswith(b)
    assert len(got[1]) < len(a) + 5 and len(got[2]) < len(b) + 5


def test_an_empty_corpus_runs_through(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
