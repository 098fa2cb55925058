"""Jobs store the named tables they promise, and a rerun replaces them."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest

from lumenfold.jobs import graph, retail


def test_sales_and_quarantine_split_every_line(spark, sf0001):
    retail.invoice_line_checks(spark, sf0001)
    total = spark.read.parquet(f"{sf0001}/invoice_lines.parquet").count()
    assert spark.table("sales").count() + spark.table("sales_quarantine").count() == total
    assert spark.table("sales_quarantine").filter("reason IS NULL").count() == 0


STORE_TWICE = """
import sys
from pyspark.sql import SparkSession
from lumenfold.jobs import graph
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.sql.warehouse.dir", sys.argv[2]).getOrCreate())
print("rows", graph.friend_edges(spark, sys.argv[1]).count(), spark.table("friend_edges").count())
"""


def test_a_new_session_replaces_the_tables_of_an_earlier_one(sf0001):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    said = [subprocess.run([sys.executable, "-c", STORE_TWICE, sf0001, warehouse], cwd=root, capture_output=True,
                           text=True, check=True).stdout for _ in range(2)]
    assert "rows" in said[0] and said[0] == said[1]
