"""What the jobs return over a folder of small tables, worked out anew in plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from lumenfold.llm import jobs

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_documents() -> list[tuple]:
    """Texts in two made-up languages; some good, some shouted; copies, near copies, a shared passage and odd rows."""
    rng = random.Random(8)
    words = {"en": ["the", "ship", "with", "thing", "wash", "other", "three", "both"],
             "de": ["und", "zug", "dunkel", "kurz", "zwei", "punkt", "jung", "kreuz"]}
    texts = []
    for i in range(160):
        lang = "en" if i % 3 else "de"
        said = " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "er"]) for _ in range(rng.randrange(12, 60)))
        texts.append((said.upper() + "!!! $$$" if i % 4 == 0 else said + ".", lang))
    shared = " ".join(f"passage{i}" for i in range(30))
    texts += [(shared + " and then", "en"), ("before it " + shared, "en"), texts[0], texts[1], (texts[5][0] + " more", "de")]
    texts += [(None, None), ("", None), ("12 34", "en"), ("Ünï " * 90, "de"), ("lone", None)]
    order = rng.sample(range(1, 400), len(texts))
    return [(d, t, lang, "s", len(t or "")) for d, (t, lang) in zip(order, texts)]


@pytest.fixture(scope="module")
def documents() -> dict[int, str]:
    return {d: t or "" for d, t, *_ in made_up_documents()}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = made_up_documents()
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    marks = [(d, int("$" not in (t or "$")), 0) for d, t, *_ in rows]
    spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(made_up_vectors().items()), "vec_id bigint, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def made_up_vectors() -> dict[int, list | None]:
    rng = np.random.default_rng(3)
    vectors = {i: [float(x) for x in row] for i, row in enumerate(rng.normal(size=(420, 16)).astype(np.float32))}
    vectors[200] = vectors[7] = vectors[8]
    return vectors | {50: None, 51: [None] + [1.0] * 15, 52: [float("nan")] * 16, 53: [float("inf")] * 16}


def test_near_duplicates(spark, tables, documents):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
        shingles = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(" ".join(s), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {d: fingerprint(t) for d, t in documents.items()}
    group = {d: d for d in prints}
    for _ in prints:  # the smallest id spreads over links until nothing changes
        closer = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 4) for d in prints}
        if closer == group:
            break
        group = closer
    assert len(set(group.values())) < len(group) - 2
    found = jobs.near_duplicate_documents(spark, tables).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {d: (f"{p:016x}", group[d]) for d, p in prints.items()}


def test_token_digests_and_places(spark, tables, documents):
    library = Tokenizer.from_str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))
    ids = {d: library.encode(t, add_special_tokens=False).ids for d, t in sorted(documents.items())}
    coded = {r.doc_id: tuple(r)[1:4] for r in jobs.encoded_documents(spark, tables).collect()}
    assert coded == {d: (len(i), hashlib.sha256(np.array(i, "<u4").tobytes()).hexdigest(), hashlib.sha256(
        library.decode(i, skip_special_tokens=False).encode()).hexdigest()) for d, i in ids.items()}
    start, places = 0, {}
    for d, i in ids.items():
        places[d] = (start, len(i) + 1, zlib.crc32(np.array([*i, 1], "<u4").tobytes()))
        start += len(i) + 1
    assert {r.doc_id: tuple(r)[1:4] for r in jobs.tokenized_files(spark, tables).collect()} == places


def test_text_without_repeats(spark, tables, documents):
    data = {d: t.encode() for d, t in documents.items()}
    seen = Counter(t[i : i + 200] for t in data.values() for i in range(len(t) - 199))
    expected = {}
    for d, t in data.items():
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected[d] = (len(t), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest())
    assert sum(e[1] > 0 for e in expected.values()) >= 4
    assert {r.doc_id: tuple(r)[1:5] for r in jobs.documents_without_repeats(spark, tables).collect()} == expected


def test_nearest_and_largest(spark, tables):
    known = {i: np.array(v, float) for i, v in made_up_vectors().items() if v and None not in v and np.isfinite(v).all()}

    def best(every, k, score):
        return {(q, rank + 1): i for q in known if q % every == 0 for rank, (_, i) in enumerate(
            sorted((score(known[q], v), i) for i, v in known.items() if i != q)[:k])}

    found = jobs.nearest_vectors(spark, tables).collect()
    near = best(100, 10, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())))
    assert {(r.query_id, r["rank"]) for r in found} == set(near)
    pairs = {(q, i) for (q, _), i in near.items()}
    assert sum((r.query_id, r.vec_id) in pairs for r in found) >= 0.9 * len(pairs)
    assert all(r.score == pytest.approx(np.linalg.norm(known[r.query_id] - known[r.vec_id]), rel=1e-12) for r in found)
    largest = best(50, 5, lambda a, b: -int(np.floor(256 * a) @ np.floor(256 * b)))
    found = jobs.largest_products(spark, tables).collect()
    assert {(r.query_id, r["rank"]): r.vec_id for r in found} == largest
    assert all(r.score == int(np.floor(256 * known[r.query_id]) @ np.floor(256 * known[r.vec_id])) for r in found)


def test_held_out_labels_are_never_learned(spark, tables, tmp_path):
    rows = made_up_documents()

    def part(d, parts):
        return zlib.crc32(str(d).encode()) % parts

    # the same tables with wrong labels wherever they must not be learned from
    wrong = [(d, t, "xx" if part(d, 4) == 2 else lang, s, n) for d, t, lang, s, n in rows]
    spark.createDataFrame(wrong, DOCUMENTS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(r.doc_id, 1 - r.quality if part(r.doc_id, 5) == 0 else r.quality) for r in spark.read.parquet(f"{tables}/labels.parquet").collect()]
    spark.createDataFrame(marks, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    truth = {d: (t, lang) for d, t, lang, *_ in rows}
    for job, parts, held in ((jobs.document_languages, 4, 2), (jobs.document_quality, 5, 0)):
        first, second = ({r.doc_id: r for r in job(spark, folder).collect()} for folder in (tables, str(tmp_path)))
        assert set(first) == set(truth) and all(0 <= r.score <= 1 for r in first.values())
        assert {d: r.held_out for d, r in first.items()} == {d: part(d, parts) == held for d in truth}
        name = "lang_pred" if "lang_pred" in first[rows[0][0]] else "predicted"
        assert {d: r[name] for d, r in first.items()} == {d: r[name] for d, r in second.items()}
        unseen = [d for d, r in first.items() if r.held_out and len(truth[d][0] or "") > 60 and truth[d][1]]
        right = [first[d][name] == (truth[d][1] if name == "lang_pred" else int("$" not in truth[d][0])) for d in unseen]
        assert len(right) > 15 and np.mean(right) >= 0.9
        if name == "lang_pred":
            assert {first[d][name] for d, (t, _) in truth.items() if not re.search(r"[^\W\d_]", t or "")} == {"und"}
