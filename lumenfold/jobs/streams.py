"""Streaming jobs bound to the raw tables (see ``lumenfold.streaming.jobs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenfold.jobs.markets import LATEST_PRICE_SQL
from lumenfold.jobs.retail import TOP_SPENDERS_SQL
from lumenfold.jobs.text import WORD_COUNT_SQL
from lumenfold.streaming import jobs as st


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word counts while book lines arrive as a stream."""
    return st.word_count_stream(spark, base_dir)


WORD_COUNT_STREAM_SQL = WORD_COUNT_SQL


def latest_price_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest close per ticker, kept current while bars arrive as a stream."""
    return st.latest_price_stream(spark, base_dir)


LATEST_PRICE_STREAM_SQL = LATEST_PRICE_SQL


def top_spenders_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top spenders per month and country, kept current while invoice lines arrive as a stream."""
    return st.top_spenders_stream(spark, base_dir)


TOP_SPENDERS_STREAM_SQL = TOP_SPENDERS_SQL
