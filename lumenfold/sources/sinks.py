"""Sinks: named tables, CSV exports and ordered text reports.

Every run writes a named table to a new folder and points the table's name at
it, so a run replaces the previous result without touching its files, also
where the session's catalog does not know of earlier runs. Reading the stored table back cuts the lineage
of the plan that produced it, which is what a multi-step job wants: later steps
(and later jobs) start from the materialised rows instead of re-running the
upstream plan.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints.

    Uses the cluster's ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint folder, where there is a SparkContext) when set, otherwise a
    folder inside the SQL warehouse. Raises ``ValueError`` where that would be
    a local folder although executors run on other machines.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    folder = f"{_warehouse(spark)}/_checkpoints"
    master = spark.conf.get("spark.master", "local")
    if not master.startswith("local") and (folder.startswith("file:") or "://" not in folder):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder


def cut_lineage(df: DataFrame, name: str = "frame") -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    The result's lineage starts at the written files, which survive the loss
    of the executors that computed them. Writing is a single pass; an RDD
    checkpoint of an unpersisted frame would compute it twice. The folder is
    unique per call, under ``<checkpoint_root>/frames/``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/frames/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def output_path(spark: SparkSession, name: str, kind: str = "exports") -> str:
    """A new folder for what one run of a job writes:
    ``<warehouse>/<kind>/<name>/<time>-<id>``. Earlier ones are kept."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{_warehouse(spark)}/{kind}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def store_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                path: str | None = None, mode: str | None = None) -> DataFrame:
    """Write ``df`` as the table ``name`` and read it back.

    By default the rows go to a new folder and the name points there from then
    on; the files of earlier runs stay. With ``path`` the table lies in that
    folder, which must be new unless ``mode="append"`` adds rows to it. A name
    held by a managed table is refused, because freeing it would delete its rows.
    """
    spark = df.sparkSession
    writer = df.write.mode(mode or "errorifexists").format("parquet")
    if not path:
        path = output_path(spark, name, "tables")
        if spark.catalog.tableExists(name) and not spark.catalog.getTable(name).isTemporary:
            if spark.catalog.getTable(name).tableType == "MANAGED":
                raise ValueError(f"{name} is a managed table; drop it or choose another name")
            # written first, so that a failed run leaves the old table in place
            rows = df.write.partitionBy(*partition_by) if partition_by else df.write
            rows.parquet(path)
            spark.sql(f"DROP TABLE {name}")
            spark.catalog.createTable(name, path=path, source="parquet")
            if partition_by:
                spark.catalog.recoverPartitions(name)
            return spark.table(name)
    writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return spark.table(name)


def store_split(df: DataFrame, column: str, names: list[str]) -> list[DataFrame]:
    """Write ``df`` in one pass as several tables: ``column`` names the table of each row.

    Tables have all columns but ``column``. As with ``store_table``, rows go to a new folder and the
    names point there from then on. A table without rows is empty. A task keeps one file open per table
    instead of sorting its rows by table, so its memory does not grow with them.
    """
    spark = df.sparkSession
    held = [n for n in names if spark.catalog.tableExists(n) and not spark.catalog.getTable(n).isTemporary]
    for name in held:
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; drop it or choose another name")
    path = output_path(spark, "-".join(names), "tables")
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, max(int(before), len(names)))
    try:
        df.write.partitionBy(column).parquet(path)
    finally:
        spark.conf.set(writers, before)
    for name in names:
        if name in held:
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=f"{path}/{column}={name}", source="parquet", schema=df.drop(column).schema)
    return [spark.table(name) for name in names]


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV export with a header row into a new folder; one file only when asked for.

    An existing folder is an error: exports never remove files.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(path)


def write_report(
    df: DataFrame,
    path: str,
    line: str,
    order_by: list[str],
    partition_by: str | None = None,
) -> None:
    """Write the text column ``line`` as a report into a new folder.

    With ``partition_by`` each distinct value gets its own folder
    (``<col>=<value>/part-*``). Rows are range-partitioned on the report key
    and the sort keys, so a large report is split over several tasks whose part
    files, read in name order, give the lines in ``order_by`` order. Without it
    the lines are globally range-sorted.
    """
    if partition_by:
        ordered = df.repartitionByRange(partition_by, *order_by).sortWithinPartitions(
            partition_by, *order_by
        )
        ordered.select(partition_by, F.col(line).alias("value")).write.mode("errorifexists").partitionBy(
            partition_by
        ).text(path)
    else:
        df.orderBy(*order_by).select(F.col(line).alias("value")).write.mode("errorifexists").text(path)


def write_text_files(df: DataFrame, path: str, line: str, file: str, order_by: list[str]) -> None:
    """One plain text file of the column ``line`` per value of ``file``, in ``order_by`` order.

    Each lies in a folder ``<file>=<value>`` of the new folder ``path``. A task sorts
    and writes one file at a time, on disk where it is large.
    """
    df.select(file, *order_by, F.col(line).alias("value")).repartition(file).sortWithinPartitions(
        file, *order_by).select(file, "value").write.mode("errorifexists").partitionBy(file).text(path)


def csv_line(columns: list[str], sep: str = ",") -> Column:
    """The columns as one line of CSV text that ends with its last known value.

    Text is quoted where it is empty or holds a separator, a quote, a line break or white space at an end.
    """
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        special = (text == "") | text.contains(sep) | text.rlike(r'^\s|["\r\n]') | F.right(text, F.lit(1)).rlike(r"\s")
        return F.when(special, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)

    fields = F.array(*[field(name) for name in columns])
    last = F.greatest(F.lit(0), *[F.when(F.col(name).isNotNull(), i + 1) for i, name in enumerate(columns)])
    return F.array_join(F.slice(fields, 1, last), sep, "")
