"""Streaming versions of word counts, latest prices and top spenders.

Each job reads its table as a stream of appended Parquet files, keeps its
state across micro-batches, stores its result table after every batch and
checkpoints its progress. ``trigger(availableNow=True)`` processes what has
arrived and stops; run again, it resumes from the checkpoint and processes
only new files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions.text import ascii_words
from lumenfold.operators.ranking import keep_extreme
from lumenfold.plans import markets, retail
from lumenfold.sources import checkpoint_root, cut_lineage
from lumenfold.streaming import changelog

# micro-batches between snapshots of a result changelog
SNAPSHOT_EVERY = 50


def stream_home(spark: SparkSession, job: str, source: str, location: str | None = None) -> str:
    """Checkpoint and result folder of a job for one input location."""
    if location:
        return location.rstrip("/")
    digest = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/streams/{job}/{digest}"


def read_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """The Parquet files of ``table`` under ``source_dir`` as a stream.

    What is named ``<table>*.parquet`` is read in arrival order, whether it is a
    file or a folder of part files; the schema comes from what is present when
    the job starts.
    """
    pattern = f"{source_dir.rstrip('/')}/{table}*.parquet"
    schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ word counts

WORD_COUNT_SCHEMA = "word string, occurrences bigint"


def word_count_stream(spark: SparkSession, source_dir: str, location: str | None = None,
                      max_files: int | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Running case-sensitive counts of ASCII alphanumeric words in ``book_lines``.

    The counts are Structured Streaming state (an update-mode aggregation);
    after each batch the updated counts go to the changelog table.
    """
    home = stream_home(spark, "word_count", f"{source_dir}/book_lines", location)
    table = f"{home}/counts"
    words = read_stream(spark, source_dir, "book_lines", max_files).select(
        F.explode(ascii_words("text")).alias("word")
    )
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, table, batch_id)
        changelog.maybe_snapshot(spark, table, WORD_COUNT_SCHEMA, ["word"], batch_id, snapshot_every)

    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    return changelog.current(changelog.history(spark, table, WORD_COUNT_SCHEMA), ["word"])


# ------------------------------------------------------------------ latest prices

LATEST_SCHEMA = "ticker string, date int, time int, close double"


def latest_price_stream(spark: SparkSession, source_dir: str, location: str | None = None,
                        max_files: int | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Each ticker's latest close, kept across batches; late rows never win over later bars.

    Each batch's latest bars per ticker are merged with the tickers' current
    latest bars from earlier batches and the winners written for batch N.
    """
    home = stream_home(spark, "latest_price", f"{source_dir}/bars", location)
    table = f"{home}/latest"
    bars = read_stream(spark, source_dir, "bars", max_files).select("ticker", "date", "time", "close")

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = cut_lineage(markets.latest_price(batch), "latest-prices")
        earlier = changelog.current(
            changelog.history(spark, table, LATEST_SCHEMA, before=batch_id), ["ticker"]
        ).join(fresh.select("ticker").distinct(), "ticker", "left_semi")
        changelog.write_batch(markets.latest_price(fresh.unionByName(earlier)), table, batch_id)
        changelog.maybe_snapshot(spark, table, LATEST_SCHEMA, ["ticker"], batch_id, snapshot_every)

    _run(
        bars.writeStream.option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    return changelog.current(changelog.history(spark, table, LATEST_SCHEMA), ["ticker"])


# ------------------------------------------------------------------ top spenders

TOTALS_SCHEMA = "month int, country string, customer_id string, spend decimal(38,2)"


def top_spenders_stream(spark: SparkSession, source_dir: str, location: str | None = None,
                        max_files: int | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Top customers per (month, country), kept current as invoice lines arrive.

    Running totals per (month, country, customer) are Structured Streaming
    state. After each batch the updated totals go to a totals changelog, and
    the winners of every (month, country) the batch touched are recomputed
    from the current totals of just those groups and written to the winners
    changelog.
    """
    home = stream_home(spark, "top_spenders", f"{source_dir}/invoice_lines", location)
    totals_table, winners_table = f"{home}/totals", f"{home}/winners"
    lines = read_stream(spark, source_dir, "invoice_lines", max_files).select(
        "invoice", "stock_code", "quantity", "invoice_date", "unit_price", "customer_id", "country"
    )
    totals = retail.customer_spend(retail.valid_sales(lines))

    def publish(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, totals_table, batch_id)
        # read back what was written; asking the batch again would compute it again
        touched = changelog.written(spark, totals_table, TOTALS_SCHEMA, batch_id).select("month", "country").distinct()
        now = changelog.current(
            changelog.history(spark, totals_table, TOTALS_SCHEMA, before=batch_id + 1),
            ["month", "country", "customer_id"],
        ).join(touched, ["month", "country"], "left_semi")
        changelog.write_batch(keep_extreme(now, "spend", by=["month", "country"]), winners_table, batch_id)
        keys = ["month", "country", "customer_id"]
        changelog.maybe_snapshot(spark, totals_table, TOTALS_SCHEMA, keys, batch_id, snapshot_every)
        changelog.maybe_snapshot(spark, winners_table, TOTALS_SCHEMA, ["month", "country"], batch_id, snapshot_every)

    _run(
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    return changelog.current(changelog.history(spark, winners_table, TOTALS_SCHEMA), ["month", "country"])
