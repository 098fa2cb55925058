"""The operators bound to the tables of a folder.

Each job is ``job(spark, base_dir) -> DataFrame`` and reads whole tables
``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm import (
    bpe, divergence, inner_products, language, neighbours, packing, quality, repeats, simhash, token_files, toxicity,
    vector_codes,
)
from lumenfold.sources import checkpoint_root, cut_lineage, read_table


def _held_out(parts: int, part: int) -> Column:
    """Whether the checksum of a document's id puts it into the part kept for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Documents whose SimHash over 4-word shingles differs in at most 4 of 64
    bits are linked; ``component_id`` is the smallest doc_id of the group.
    """
    groups = simhash.near_duplicates(read_table(spark, base_dir, "documents"), words=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bins of 8,192 bytes for all documents; a bin never holds two documents of a source or of a near-duplicate group."""
    docs = read_table(spark, base_dir, "documents")
    # what packing needs travels as the key, so that repeated ids need no join; lower case makes copies in capitals alike
    items = docs.select(F.struct("doc_id", "source", F.octet_length("text").alias("length")).alias("item"), F.lower("text").alias("text"))
    groups = simhash.near_duplicates(items, key="item", words=4, distance=4)
    return packing.pack(groups.select("item.*", F.xxhash64("component_id").alias("cluster")),
                        length=F.col("length"), cluster=F.col("cluster"), capacity=8192)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the quarter that is held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", _held_out(4, 2).alias("held_out"))
    model = language.fit(docs.filter("not held_out"))
    found = language.identify(docs, model)
    return found.select("doc_id", "held_out", F.col("language.name").alias("lang_pred"), "language.score",
                        "language.accepted")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned without the fifth that is held out; 1 from 0.3 on."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", _held_out(5, 0).alias("held_out"))
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality")
    scored = quality.score(docs, quality.fit(docs.filter("not held_out"), labels), into="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once all 200-byte strings that occur twice are cut."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    cut = repeats.cut_repeats(docs, length=200)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _tokenizer(folder: str | None, name: str) -> str:
    """The JSON text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encoded_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(
        read_table(spark, base_dir, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenized_files(spark: SparkSession, base_dir: str, tokenizers: str | None = None, path: str | None = None) -> DataFrame:
    """Write all documents' token ids to compact files, and say where in them each document lies.

    ``path`` must not exist yet; by default a new folder beside the checkpoints.
    """
    path = path or f"{checkpoint_root(spark)}/tokens/{uuid.uuid4().hex}"
    token_files.write_token_files(
        read_table(spark, base_dir, "documents"), path, _tokenizer(tokenizers, "word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest neighbours found for every hundredth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    index = neighbours.build_index(vectors, "vec_id", "embedding", copies=11)
    return neighbours.nearest(index, vectors.filter("vec_id % 100 = 0"), "vec_id", "embedding", k=10)


def largest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, base_dir, "embeddings").filter(finite).select("vec_id", steps.alias("steps"))
    return inner_products.largest_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), "vec_id", "steps", k=5)


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 4-byte code for every vector, its error, the error summed over equal labels, and the codebooks' checksum."""
    vectors = read_table(spark, base_dir, "embeddings").select(F.struct("vec_id", "label").alias("item"), "embedding")
    found, books = vector_codes.compress(vectors, "item", "embedding")
    codes = cut_lineage(found.select("item.*", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that set each apart."""
    found = divergence.divergence(read_table(spark, base_dir, "documents"))
    return found.withColumnRenamed("language", "lang")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the third that is held out; 1 from 0.7 on."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", _held_out(3, 1).alias("held_out"))
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.fit(docs.filter("not held_out"), labels), into="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
