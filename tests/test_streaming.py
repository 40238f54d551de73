"""Streaming jobs give the same final result however the feed is cut into
batches, and a restart resumes without losing or repeating changes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import compare
from pestgrid.sources.tables import read_table
from pestgrid.streaming.first_arrival import first_arrival_changes


def _land(spark, sf001, root, pieces, order="arrived_at"):
    """Split the feed into ``pieces`` files in ``root`` (made up for the test:
    the same rows, landed as several files)."""
    df = read_table(spark, sf001, "inspection_feed")
    ranked = df.withColumn(
        "_piece", (F.percent_rank().over(Window.orderBy(order, "change_id")) * pieces).cast("int"))
    paths = []
    for i in range(pieces + 1):
        part = ranked.where(F.col("_piece") == i).drop("_piece")
        path = os.path.join(root, "landing", f"part_{i:03d}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _copy_files(paths, dest):
    """Move landed files into the watched folder, one per call."""
    import time

    os.makedirs(dest, exist_ok=True)
    base = time.time() - 10_000
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                src = os.path.join(p, name)
                target = os.path.join(dest, os.path.basename(p) + ".parquet")
                with open(src, "rb") as a, open(target, "wb") as b:
                    b.write(a.read())
                # Landing order is the order the file source reads them in.
                stamp = base + 10 * len(os.listdir(dest))
                os.utime(target, (stamp, stamp))


def test_an_earlier_arrival_takes_the_known_one_back(spark, scratch_dir):
    """Made-up changes: the second batch holds an earlier arrival of a known key without a ticket, and a repeat."""
    rows = [(None, 1, 5, 50, "a"), ("T", 1, 5, 51, "b")], [(None, 1, 4, 49, "c"), ("T", 1, 5, 51, "b"), ("T", 2, 9, 60, "d")]
    schema = "job_ticket_or_work_order_id string, inspection_ts long, arrived_at long, change_id long, kind string"
    for _ in range(2):  # a repeated batch changes nothing
        got = [sorted(tuple(r) for r in first_arrival_changes(spark.createDataFrame(batch, schema), ["kind"], f"{scratch_dir}/firsts", n).collect())
               for n, batch in enumerate(rows)]
        assert got == [[(1, "a"), (1, "b")], [(-1, "a"), (1, "c"), (1, "d")]]
