"""Keyed result tables maintained from micro-batches.

A result table is kept as a changelog: micro-batch ``N`` writes, under
``<path>/batch=N``, the current rows of every key it touched. The current
table is, for each key, the rows of the highest batch holding that key.

Every ``snapshot_every`` batches the whole current table is also written
under ``<path>_snapshots/batch=N``, then a marker
``<path>_snapshots/_markers/batch=N`` records that snapshot ``N`` is
complete. Readers then read the latest snapshot plus the changelog
batches after it, so a long-running stream does not re-read its whole
history; older folders are simply no longer read.

Why this shape:

* Replaying a batch after a failure rewrites exactly ``batch=N`` (and its
  snapshot) from the same input and the batches before it, so results are
  exactly-once even though ``foreachBatch`` is at-least-once. A snapshot is
  only used for batches after it, so replaying the snapshot's own batch falls
  back to the full history.
* Each batch writes only the keys it touched; nothing is rewritten in place,
  so no job reads and overwrites the same files. Only a batch's own folders
  are ever rewritten (when that batch is replayed); markers are only added.
  A missing marker only makes readers read more history, never a wrong table.
* Reading the current table is a map-side combined ``max(batch)`` per key
  and a join back, not a window over a key's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or rewrite on replay) the rows of micro-batch ``batch_id``."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def written(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that micro-batch ``batch_id`` wrote."""
    return spark.read.schema(schema).parquet(f"{path}/batch={batch_id}")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"{schema}, batch bigint").parquet(path)
    except AnalysisException:
        return None


def _markers(path: str) -> str:
    return f"{path}_snapshots/_markers"


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Batch id of the latest complete snapshot of the table at ``path``, if any."""
    try:
        row = spark.read.schema("done boolean, batch bigint").parquet(_markers(path)).agg(F.max("batch")).first()
    except AnalysisException:
        return None
    return None if row is None or row[0] is None else int(row[0])


def _has_marker(spark: SparkSession, path: str, batch_id: int) -> bool:
    try:
        return spark.read.parquet(f"{_markers(path)}/batch={batch_id}").count() > 0
    except AnalysisException:
        return False


def history(spark: SparkSession, path: str, schema: str, before: int | None = None,
            snapshot_below: int | None = None) -> DataFrame:
    """Rows to rebuild the table from (with their ``batch``), optionally only
    from batches < ``before``: the latest usable snapshot and the changelog
    batches after it, or the whole changelog. A snapshot is usable when its
    batch is below ``snapshot_below`` (default ``before``)."""
    rows = _read(spark, path, schema)
    if rows is None:
        return spark.createDataFrame([], f"{schema}, batch bigint")
    if before is not None:
        rows = rows.filter(F.col("batch") < before)
    snap = latest_snapshot(spark, path)
    limit = snapshot_below if snapshot_below is not None else before
    if snap is not None and (limit is None or snap < limit):
        base = _read(spark, f"{path}_snapshots", schema)
        if base is not None:
            base = base.filter(F.col("batch") == snap)
            rows = base.unionByName(rows.filter(F.col("batch") > snap))
    return rows


def current(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the rows of the latest batch that wrote it (``batch`` dropped)."""
    latest = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return rows.join(latest, [*keys, "batch"], "inner").drop("batch")


def maybe_snapshot(spark: SparkSession, path: str, schema: str, keys: Sequence[str], batch_id: int,
                   snapshot_every: int) -> None:
    """Every ``snapshot_every`` batches, write the current table as a snapshot
    of batch ``batch_id`` and then add its marker."""
    if snapshot_every <= 0 or batch_id == 0 or batch_id % snapshot_every != 0:
        return
    if _has_marker(spark, path, batch_id):
        return  # complete already: this is a replay of the batch
    # never rebuild a snapshot from itself (a replay of the batch that wrote it)
    table = current(history(spark, path, schema, before=batch_id + 1, snapshot_below=batch_id), keys)
    table.write.mode("overwrite").parquet(f"{path}_snapshots/batch={batch_id}")
    spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(
        f"{_markers(path)}/batch={batch_id}"
    )
