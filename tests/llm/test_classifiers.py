"""Language and quality models, by their accuracy on texts they have not seen."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lumenfold.llm import language, quality
from tests.conftest import data_root

# made-up word lists standing for three languages
WORDS = {"aa": "the and thing with other where shell", "bb": "der und nicht schön über zwischen acht", "cc": "el niño y también que ción año"}


def texts(rng: random.Random, lang: str, count: int) -> list[str]:
    return [" ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.randint(5, 60))) for _ in range(count)]


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, t, lang) for i, (t, lang) in enumerate((t, lang) for lang in WORDS for t in texts(rng, lang, 80))]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit(df.filter("doc_id % 2 = 0"))
    got = language.identify(df.filter("doc_id % 2 = 1"), model).collect()
    assert sum(r.lang == r.language.name and r.language.accepted for r in got) >= 0.98 * len(got)
    # made-up odd texts: null, empty, no letters, an unknown script
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!"), (4, "ゆきがふる" * 20)], "doc_id bigint, text string")
    found = {r.doc_id: r.language for r in language.identify(odd, model).collect()}
    assert [found[k].name for k in (1, 2, 3)] == ["und"] * 3 and not any(found[k].accepted for k in found)
    nothing = language.fit(df.filter("lang IS NULL"))
    assert {r.language.name for r in language.identify(df, nothing).collect()} == {"und"}


def test_texts_of_a_language_not_learned_are_rejected(spark):
    rng = random.Random(4)
    # made-up languages of 300 random words each; "dd" is not learned and borrows a tenth of its words from "aa"
    words = {lang: ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(3, 8))) for _ in range(300)]
             for lang in ("aa", "bb", "dd")}
    words["dd"][:30] = words["aa"][:30]

    def text(lang: str, count: int) -> str:
        return " ".join(rng.choices(words[lang], k=count))

    labelled = [(text(lang, rng.choice([2, 5, 20, 80, 200])), lang) for lang in ("aa", "bb") for _ in range(200)]
    model = language.fit(spark.createDataFrame([(i, *row) for i, row in enumerate(labelled)], "doc_id int, text string, lang string"))
    new = [("learned", text(lang, count)) for lang in ("aa", "bb") for count in (3, 10, 50, 150) for _ in range(10)]
    new += [("mixed", text("aa", count) + " " + text("bb", count)) for count in (10, 50, 100) for _ in range(10)]
    new += [("unknown", text("dd", count)) for count in (50, 100, 200) for _ in range(20)]
    found = language.identify(spark.createDataFrame(new, "kind string, text string"), model).collect()
    kept = {kind: [r.language.accepted for r in found if r.kind == kind] for kind in ("learned", "mixed", "unknown")}
    assert all(kept["learned"]) and all(kept["mixed"]) and sum(kept["unknown"]) <= 0.05 * len(kept["unknown"])


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_each_language_of_the_corpus_left_out(spark, left_out):
    docs = spark.read.parquet(f"{data_root()}/sf0.1/documents.parquet").filter("lang IS NOT NULL AND text RLIKE '[A-Za-z]'")
    model = language.fit(docs.filter(F.col("lang") != left_out).filter("doc_id % 2 = 0"))
    unseen = docs.filter("doc_id % 2 = 1").select("lang", "text")
    # texts in two learned languages: the first 2,000 characters of one text of each, by their order
    parts = unseen.filter(F.col("lang") != left_out).select("lang", F.substring("text", 1, 2000).alias("text"), F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"))).alias("n"))
    mixed = parts.groupBy("n").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"), F.count("*").alias("k")).filter(
        "k > 1").select(F.lit("mixed").alias("lang"), "text")
    found = language.identify(unseen.unionByName(mixed), model).groupBy("lang").agg(
        F.avg(F.col("language.accepted").cast("int")).alias("accepted")).collect()
    accepted = {r.lang: r.accepted for r in found}
    assert accepted.pop(left_out) <= 0.05
    assert min(accepted.values()) >= 0.99, accepted


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    good = texts(rng, "aa", 150)
    bad = [rng.choice([t.upper().replace(" ", "!! "), " ".join([t.split()[0]] * 30), t.replace(" ", "### ")]) for t in texts(rng, "aa", 150)]
    rows = [(i, t) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i, _ in rows] + [(None, 1), (1000, None)], "doc_id bigint, quality int")
    model = quality.fit(docs.filter("doc_id % 2 = 0"), labels)
    got = {r.doc_id: r.quality_score for r in quality.score(docs, model).collect()}
    assert sum((got[i] >= 0.5) == (i < 150) for i, _ in rows if i % 2) >= 0.95 * 150
    assert got[1000] == got[1001] and all(0 <= s <= 1 for s in got.values())
    untaught = quality.fit(docs, labels.filter("quality = 1"))
    assert len({r.quality_score for r in quality.score(docs, untaught).collect()}) == 1
