"""Toxicity scores on held-out texts, and the factorization machine's formula. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from lumenfold.llm import jobs, toxicity

PLAIN = [a + b + c for a in ("ba", "ko", "mi", "tru", "sel") for b in ("ra", "ni", "lo", "ste") for c in ("n", "ta", "ru", "")]


def text(rng: random.Random, *extra: str) -> str:
    words = rng.choices(PLAIN, k=rng.randint(20, 200)) + list(extra)
    rng.shuffle(words)
    return " ".join(words)


def corpus(rng: random.Random, count: int) -> list[tuple[str, int]]:
    """Toxic texts name a group beside a slight; either alone is harmless. Some hold forms of one insult."""
    rows = []
    for i in range(count):
        slight, group = rng.choice(["vermins", "filthy"]), rng.choice(["northfolk", "southfolk"])
        toxic = (text(rng, slight, group), 1)
        rows.append([(text(rng), 0), (text(rng), 0), (text(rng, slight), 0), (text(rng, group), 0), toxic, toxic,
                     (text(rng, *("gromp" + rng.choice(PLAIN) for _ in range(3))), 1)][i % 7])
    return rows


def test_pairs_of_words_and_forms_of_an_insult(spark):
    rng = random.Random(3)
    rows = [(i, t, y) for i, (t, y) in enumerate(corpus(rng, 1500))]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(df.filter("doc_id % 3 > 0").select("doc_id", "text"), df.select("doc_id", "toxic"))
    got = {r.doc_id: r.toxicity for r in toxicity.score(df, model).collect()}
    unseen = [(got[i] >= 0.5) == y for i, _, y in rows if i % 3 == 0]
    assert sum(unseen) >= 0.97 * len(unseen)
    # weights alone can't tell the pair from its parts
    alone = toxicity.ToxicityModel(model.place, model.weights, np.zeros_like(model.vectors), model.bias)
    added = {r.doc_id: r.toxicity for r in toxicity.score(df, alone).collect()}
    assert sum((added[i] >= 0.5) == y for i, _, y in rows if i % 3 == 0) < sum(unseen)


def test_margins_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    model = toxicity.ToxicityModel(np.zeros(1, np.int16), rng.normal(size=6), rng.normal(size=(6, 3)), 0.5)
    values = rng.random((4, 6))
    want = [0.5 + x @ model.weights + sum(model.vectors[i] @ model.vectors[j] * x[i] * x[j] for i in range(6) for j in range(i))
            for x in values]
    assert np.allclose(model.margins(values), want)


def test_terms_do_not_depend_on_pieces_or_neighbours(monkeypatch):
    place = np.arange(toxicity.BUCKETS) % 1000
    texts = ["Some words, some WORDS", "", None, "ends", "starts é日本 " * 3, "x"]
    whole = [toxicity.term_values(pa.array([t], pa.string()), place)[1:] for t in texts]
    monkeypatch.setattr(toxicity, "PIECE", 5)
    number, places, values = toxicity.term_values(pa.array(texts), place)
    for i, (want_places, want_values) in enumerate(whole):
        assert (places[number == i] == want_places).all() and (values[number == i] == want_values).all()


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "fine words here"), (4, "fine words here"), (None, "no key")],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (4, 0), (3, None), (None, 1)], "doc_id bigint, toxic int")
    scores = [r.toxicity for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()]
    assert len(scores) == 6 and len(set(scores)) == 1 and 0 < scores[0] < 0.5
    few = labels.union(spark.createDataFrame([(2, 1)], labels.schema))
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score(docs, toxicity.fit(docs, few)).collect())
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labels)).collect() == []


def test_document_toxicity_of_a_folder(spark, tmp_path):
    rows = [(i, t, y) for i, (t, y) in enumerate(corpus(random.Random(9), 900))]
    df = spark.createDataFrame([*rows, (9999, None, None)], "doc_id bigint, text string, toxic int")
    df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    # labels of held-out rows are wrong on purpose: learning from them would show
    held = "crc32(string(doc_id)) % 3 = 1"
    df.selectExpr("doc_id", f"if({held}, 1 - toxic, toxic) AS toxic").filter("toxic IS NOT NULL").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in jobs.document_toxicity(spark, str(tmp_path)).collect()}
    want_held = {r.doc_id for r in df.filter(held).collect()}
    assert len(got) == 901 and {i for i, r in got.items() if r.held_out} == want_held
    assert all(r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for r in got.values())
    right = [got[i].predicted == y for i, _, y in rows if i in want_held]
    assert sum(right) >= 0.95 * len(right)
