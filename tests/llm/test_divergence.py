"""Source divergence against a direct count over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from lumenfold.llm import divergence, jobs


def direct(rows, least_docs: int, top: int) -> set[tuple]:
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(words)
        holding[lang].update(set(words))
    out = set()
    for lang in holding:
        kept = [w for w, n in holding[lang].items() if n >= least_docs]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        own = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        whole = shares(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[w] - q[w]) for w in kept), other.encode(), other) for other, q in own.items() if other != source]
            terms = [(whole[w] - p[w], w.encode(), w) for w in kept if counts[lang, source][w] and p[w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def made_up(rng: random.Random, count: int, sources: int) -> list[tuple]:
    words = ["The", "the", "schön", "Ärger", "a", "don't", "x1y", "ß", "zoo", "日本", "É"] + ["w" + chr(97 + i) * 2 for i in range(26)]
    rows = []
    for _ in range(count):
        source = rng.choice([None, "", *(f"s{i}" for i in range(sources))])
        own = words[sum(map(ord, source or "")) % 5 :: 2]
        rows.append((rng.choice([None, "", " ".join(rng.choices(own, k=rng.randint(1, 30)))]), rng.choice(["en", "en", "de", None]), source))
    return rows + rows[:20] + [("rare", "fr", "s1"), ("other", "fr", "s2"), (None, "fr", "s3")]


def test_equals_a_direct_count(spark):
    rows = made_up(random.Random(3), 400, 6)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, p int, word string")
    got = divergence.divergence(df.repartition(7), least_docs=8, top=5).collect()
    assert {tuple(r) for r in got} == direct(rows, 8, 5) and len(got) == len(direct(rows, 8, 5))
    assert divergence.divergence(df.filter("p > 1")).collect() == []


def test_many_sources_are_compared_in_bands(spark, monkeypatch):
    monkeypatch.setattr(divergence, "ROWS", 4)
    monkeypatch.setattr(divergence, "COLUMNS", 5)
    rows = made_up(random.Random(4), 500, 15)
    df = spark.createDataFrame(rows, "text string, lang string, source string")
    got = divergence.divergence(df, least_docs=3, top=4).collect()
    assert {tuple(r) for r in got} == direct(rows, 3, 4) and len(got) == len(direct(rows, 3, 4))


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 7)
    text = b"aa bb   cccccccccccc d  e aa "
    assert sum(divergence.pieces(text), []) == text.split()


def test_trees_hold_all_values():
    rng = np.random.default_rng(2)
    for density in (0, 0.05, 1):
        matrix = rng.integers(1, 99, (8, 8)) * (rng.random((8, 8)) < density)
        tree = divergence.SquareTree(*np.nonzero(matrix), matrix[np.nonzero(matrix)], 3)
        zero = np.zeros(8, np.int64)
        far, columns = divergence.row_distances(tree, tree, zero, zero, False)
        assert (far == np.abs(matrix[:, None] - matrix[None]).sum(axis=2)).all()
        assert (columns == ((matrix[:, None] > 0) | (matrix[None] > 0)).sum(axis=2)).all()


def test_source_divergence_of_a_folder(spark, tmp_path):
    rows = made_up(random.Random(8), 600, 3)
    df = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("monotonically_increasing_id() AS doc_id", "*")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.source_divergence(spark, str(tmp_path))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in got.collect()} == direct(rows, 30, 50)
