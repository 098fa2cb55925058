"""Best-fit packing and conversations rebuilt from quotes."""

from __future__ import annotations

import random

from lumenfold.llm import jobs, packing, quotes


def test_best_fit_takes_the_tightest_compatible_bin():
    # made-up items: (length, source, cluster)
    items = [(60, "a", 1), (50, "b", 2), (40, "a", 3), (40, "c", 2), (10, None, None)]
    bins = packing.best_fit([i[0] for i in items], [i[1] for i in items], [i[2] for i in items], 100)
    assert bins == [0, 1, 1, 0, 1]


def test_packing_keeps_every_byte_apart_from_its_like(spark):
    rng = random.Random(3)
    texts = [rng.choice("xyz") * rng.choice([0, 5, 90, 130, 100, 250]) for _ in range(300)] + [None]
    rows = [(i, t, rng.choice(["hot", "hot", "b", "c", None])) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4)
    pieces = packing.pack(df, capacity=100).collect()
    bins: dict = {}
    covered: dict = {}
    for p in pieces:
        covered.setdefault(p.doc_id, []).append((p.start, p.length))
        if p.bin is not None:
            bins.setdefault(p.bin, []).append(p)
    for i, text, _ in rows:
        at = 0
        for start, length in sorted(covered[i]):
            assert start == at
            at += length
        assert at == len(text or "")
    for own in bins.values():
        assert sum(p.length for p in own) <= 100
        assert sorted(p.position for p in own) == list(range(len(own)))
        for column in (1, 2):
            kinds = [rows[p.doc_id][column] for p in own if rows[p.doc_id][column] is not None]
            assert len(kinds) == len(set(kinds))


def test_near_copies_from_different_sources_get_different_bins(spark, tmp_path):
    rng = random.Random(6)
    rows = []
    for i in range(10):
        words = ["é" + "".join(rng.choices("abcdefgh", k=4)) for _ in range(550)]
        changed = [*words[:300], "other", *words[301:]]
        rows += [(3 * i, " ".join(words), "a"), (3 * i + 1, " ".join(changed), "b"), (3 * i + 2, " ".join(words).upper(), "c")]
    rows.append(rows[0])  # a row stored twice
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    pieces = jobs.packed_documents(spark, str(tmp_path)).collect()
    assert sorted(p.doc_id for p in pieces) == sorted(row[0] for row in rows)
    held = [(p.bin, p.doc_id // 3) for p in pieces]
    assert len(set(held)) == len(held) and len({b for b, _ in held}) < len(held)


def test_replies_follow_what_they_quote(spark):
    # made-up mails
    rows = [
        (1, 10, "Shall we meet?\nFriday suits me."), (2, 11, "Yes, at noon.\n\nAnn wrote:\n> Shall we meet?\n> Friday  suits me."),
        (3, 12, "> Yes, at noon.\n> > shall we meet?\nNoon is fine."), (4, 13, "Another matter > this one"),
        (5, 9, "> Never written by anyone\nhello"), (6, 14, None), (None, 15, "> Shall we meet?"), (7, 16, ">> Friday suits me.\nLate answer"),
    ]
    df = spark.createDataFrame(rows, "id bigint, sent int, text string").withColumnRenamed("id", "mail")
    got = {r.mail: (r.reply_to, r.conversation, r.depth, r.own_text) for r in quotes.link_quotes(df, "mail", "sent", "text").collect()}
    assert got[1] == (None, 1, 0, "Shall we meet?\nFriday suits me.")
    assert got[2] == (1, 1, 1, "Yes, at noon.")
    assert got[3] == (2, 1, 2, "Noon is fine.")
    assert got[4] == (None, 4, 0, "Another matter > this one")
    assert got[5] == (None, 5, 0, "hello") and got[6] == (None, 6, 0, None)
    assert got[7] == (1, 1, 1, "Late answer") and len(got) == 8
    assert quotes.link_quotes(df.limit(0), "mail", "sent", "text").count() == 0


def test_replies_to_messages_that_repeat_earlier_lines(spark):
    # made-up mails: the id, the one it answers, and the text
    rows = [
        (0, None, "Hi all\na1\na2"), (1, None, "Hi all\nb1"),
        (2, 1, "> Hi all\n> b1\n> > Hi all\n> > a1\n> > a2\nfine"),
        (3, 0, "> Hi all\n> a1\npart of it"),
        (4, 0, "Yes\nAnn wrote:\n> Hi all\n> a1\n> a2"), (5, 1, "Yes\nBob wrote:\n> Hi all\n> b1"),
        (6, 4, "> Yes\n> Ann wrote:\n> > Hi all\n> > a1\n> > a2\ngood"), (7, 5, "> Yes\nthe last of them"),
    ]
    df = spark.createDataFrame([(i, text) for i, _, text in rows], "id bigint, text string")
    got = {r.id: r.reply_to for r in quotes.link_quotes(df, "id", "id", "text").collect()}
    assert got == {i: parent for i, parent, _ in rows}


def test_authors_are_found_across_ranges(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randint(0, 300), i, rng.random() < 0.3) for i in range(2000)]
    df = spark.createDataFrame(rows, "said int, at int, id int, writes boolean")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.id: (tuple(r.first), tuple(r.last)) for r in quotes.earlier_authors(df, ["said"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {}
    for said, at, i, writes in rows:
        authors = [(t, k) for s, t, k, w in rows if w and s == said and t < at]
        if not writes and authors:
            expected[i] = (min(authors), max(authors))
    assert got == expected
