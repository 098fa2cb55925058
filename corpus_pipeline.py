"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns them
with the same columns; the last returns where every piece of a document goes.
``run`` writes the result of each stage as Parquet and reads it back, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm import language, packing, quality, repeats, simhash
from lumenfold.sources import cut_lineage, read_table


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added while the documents have a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus's languages."""
    found = _unused(docs, "language")
    return language.identify(docs, language.fit(docs), into=found).filter(F.col(found)["accepted"]).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier gives a chance of 0.3 or more to be good."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    score = _unused(docs, "quality")
    return quality.score(docs, quality.fit(docs, labels), into=score).filter(F.col(score) >= 0.3).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows are told apart by their place in the files, so that of a row stored
    twice one stays, and a row without an id is kept unless a row with one is like it.
    """
    if not docs.inputFiles():
        docs = cut_lineage(docs, "documents")
    row = _unused(docs, "row")
    rows = docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(row))
    keyed = rows.select("text", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", row).alias("key"))
    groups = simhash.near_duplicates(keyed, key="key", words=4, distance=4)
    first = groups.filter("key = component_id").select(F.col("key")[row].alias(row))
    # hashing the numbers saves sorting the texts
    return rows.join(first.hint("shuffle_hash"), row, "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur elsewhere; documents left blank go."""
    # the other columns travel as one, whatever their names
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"), "text")
    cut = repeats.cut_repeats(whole, length=200, whole_characters=True).select("document", F.col("kept").cast("string").alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.filter(F.col("text").rlike(r"\S")).select(
        *(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 8,192 bytes."""
    return packing.pack(docs, capacity=8192)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
