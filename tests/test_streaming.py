"""Streaming jobs: several micro-batches, a stop and a restart from the checkpoint.

The input table is cut into files in arrival (row) order; the job first sees
some files, is stopped, then more files arrive and it is restarted. The final
result must equal the batch job over the whole table: nothing skipped and
nothing counted twice.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from lumenfold.jobs import markets, retail, text
from lumenfold.streaming import jobs as st
from tests.oracle import normalise


def _split(src: str, table: str, dest: str, parts: int) -> list[str]:
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(dest, f"{table}-{i:03d}.parquet.tmp")
        pq.write_table(t.slice(i * step, step), name)
        names.append(name)
    return names


def _arrive(files: list[str]) -> None:
    for f in files:
        os.rename(f, f[: -len(".tmp")])


CASES = [
    ("book_lines", st.word_count_stream, text.word_count),
    ("bars", st.latest_price_stream, markets.latest_price),
    ("invoice_lines", st.top_spenders_stream, retail.top_spenders),
]


@pytest.mark.parametrize("snapshot_every", [0, 2])
@pytest.mark.parametrize("table,stream_job,batch_job", CASES, ids=[c[0] for c in CASES])
def test_stream_restart_matches_batch(spark, odd_dir, table, stream_job, batch_job, snapshot_every):
    """With snapshots every two batches, readers start from a snapshot."""
    src_dir = tempfile.mkdtemp(prefix=f"stream-src-{table}-")
    home = tempfile.mkdtemp(prefix=f"stream-home-{table}-")
    files = _split(os.path.join(odd_dir, f"{table}.parquet"), table, src_dir, 5)
    _arrive(files[:2])
    first = stream_job(spark, src_dir, location=home, max_files=1, snapshot_every=snapshot_every)
    assert first.count() > 0
    _arrive(files[2:])
    final = stream_job(spark, src_dir, location=home, max_files=1, snapshot_every=snapshot_every)
    expected = batch_job(spark, odd_dir)
    assert normalise([tuple(r) for r in final.select(expected.columns).collect()]) == normalise(
        [tuple(r) for r in expected.collect()]
    )
    snapshots = [d for d in os.listdir(home) if d.endswith("_snapshots")]
    assert bool(snapshots) == bool(snapshot_every)
    # a third run sees no new files and leaves the result unchanged
    again = stream_job(spark, src_dir, location=home, max_files=1, snapshot_every=snapshot_every)
    assert again.count() == final.count()


def test_stream_reads_a_table_stored_as_a_folder(spark, odd_dir):
    src_dir = tempfile.mkdtemp(prefix="stream-src-folder-")
    folder = os.path.join(src_dir, "bars.parquet")
    os.mkdir(folder)
    files = _split(os.path.join(odd_dir, "bars.parquet"), "part", folder, 4)
    home = tempfile.mkdtemp(prefix="stream-home-folder-")
    _arrive(files[::2])
    st.latest_price_stream(spark, src_dir, location=home, max_files=1)
    _arrive(files[1::2])
    final = st.latest_price_stream(spark, src_dir, location=home, max_files=1)
    expected = markets.latest_price(spark, odd_dir)
    assert normalise([tuple(r) for r in final.select(expected.columns).collect()]) == normalise(
        [tuple(r) for r in expected.collect()]
    )


def test_snapshot_batch_replay_rebuilds_from_history(spark):
    from lumenfold.streaming import changelog

    path = tempfile.mkdtemp(prefix="changelog-") + "/t"
    schema = "k string, v bigint"
    # made-up batches: batch 2 takes a snapshot; replaying batch 2 must not read its own snapshot
    for batch_id, rows in [(0, [("a", 1), ("b", 1)]), (1, [("a", 2)]), (2, [("c", 5)])]:
        changelog.write_batch(spark.createDataFrame(rows, schema), path, batch_id)
        changelog.maybe_snapshot(spark, path, schema, ["k"], batch_id, 2)
    changelog.write_batch(spark.createDataFrame([("c", 5)], schema), path, 2)
    changelog.maybe_snapshot(spark, path, schema, ["k"], 2, 2)
    got = sorted(tuple(r) for r in changelog.current(changelog.history(spark, path, schema), ["k"]).collect())
    assert got == [("a", 2), ("b", 1), ("c", 5)]
    assert changelog.latest_snapshot(spark, path) == 2
