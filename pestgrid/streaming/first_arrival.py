"""First arrival per inspection key over micro-batches, as signed changes.

For each key (ticket, inspection time; a null ticket is a key like any other)
the record that arrived first counts, by (arrived_at, change_id). Each batch stores
its own first record per key. A batch that brings a key's first record adds it with
sign +1; one that brings an even earlier record for a known key (possible when
batches are not in arrival order) also takes the old record back with sign -1.
Summing signed rows therefore gives counts over first arrivals, exact for any
batching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestgrid.schema import DEDUP_KEY
from pestgrid.streaming.batches import read_batches, write_batch


def first_arrival_changes(batch: DataFrame, values: Sequence[str], output: str, batch_id: int) -> DataFrame:
    """Signed first-arrival rows of one batch of parsed upserts: ``sign`` (+1 / -1) and the ``values``
    columns of the record.

    The first records of all batches are kept at ``output``. They are a few narrow columns, compared
    with those of earlier batches in one shuffle on the key; a repeated batch compares with the same ones."""
    firsts = batch.groupBy(*DEDUP_KEY).agg(F.min(F.struct("arrived_at", "change_id", *values)).alias("first"))
    write_batch(firsts, output, batch_id)
    stored = read_batches(batch.sparkSession, output, firsts.schema)
    if batch_id == 0:
        return stored.where("batch_id = 0").select(F.lit(1).alias("sign"), *[F.col(f"first.{v}") for v in values])
    known = F.when(F.col("batch_id") < batch_id, F.col("first"))
    changed = (stored.where(F.col("batch_id") <= batch_id).groupBy(*DEDUP_KEY)
               .agg(F.min(known).alias("old"), F.min("first").alias("new")).where("old is null or new < old"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("first")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("first")))
    return (changed.select(F.inline(signed)).where("first is not null")
            .select("sign", *[F.col(f"first.{v}") for v in values]))
