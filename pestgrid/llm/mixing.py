"""Mix sources to target weights by temperature, and lay the result out as a training order.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the
natural mix, 0 makes all sources equal. The exponent is found by bisection, as
the value nearest to 1 at which the mix reaches a target entropy, or the lowest
one at which no source is repeated more often than allowed.

The weights are then realised within a token budget. A pass over a source is a
permutation of its documents by hash, cut into blocks. Whole passes are taken
first; of the last pass, whole blocks and then single documents of one more block
are taken until the source's budget is used up. Only token counts are shuffled,
and only one block of a source ever meets in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestgrid.session import shared_dir

#: No source is read more often than this in one mix.
MOST_PASSES = 4.0
#: Blocks of a permutation, as a power of two.
BLOCK_BITS = 12


def weights(tokens: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    """Share of each source in the mix; sources without tokens get none."""
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent if n else 0.0 for s, n in tokens.items()}
    whole = sum(raised.values())
    return {s: x / whole if whole else 0.0 for s, x in raised.items()}


def entropy(shares: dict[str | None, float]) -> float:
    return -sum(x * math.log(x) for x in shares.values() if x > 0)


def most_passes(tokens: dict[str | None, int], shares: dict[str | None, float], budget: float) -> float:
    """How often the most repeated source is read to fill its share of the budget."""
    return max((shares[s] * budget / n for s, n in tokens.items() if n), default=0.0)


def find_exponent(tokens: dict[str | None, int], budget: float, target_entropy: float | None = None,
                  passes: float = MOST_PASSES) -> float:
    """The exponent in [0, 1] by bisection: with a target entropy the highest that reaches
    it (0 if none does), else the lowest that keeps every source within ``passes``
    (1 if none does). Both measures fall as the exponent grows."""
    if target_entropy is None:
        fits = lambda e: most_passes(tokens, weights(tokens, e), budget) <= passes
        low_fits = False
    else:
        fits = lambda e: entropy(weights(tokens, e)) >= target_entropy
        low_fits = True
    if fits(0.0 if not low_fits else 1.0):
        return 0.0 if not low_fits else 1.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        if fits(middle) == low_fits:
            low = middle
        else:
            high = middle
    return low if low_fits else high


def token_count(text: Column) -> Column:
    """White-space separated words; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix(documents: DataFrame, budget: int | None = None, target_entropy: float | None = None,
        passes: float = MOST_PASSES, seed: int = 0) -> DataFrame:
    """The documents of the mix, with all their columns and, for each copy:

    ``mix_tokens`` (its words), ``mix_pass`` (0-based pass over its source) and
    ``mix_order`` (0 to 1; columns of these names are replaced): reading by it gives every stretch of the mix about the
    target weights.

    ``budget`` is in tokens, by default as many as the documents have. The last document
    that a source takes is the last that fits its share. Null is a source of its own;
    documents without tokens are in no mix; repeated rows count as separate documents."""
    spark = documents.sparkSession
    shared_dir(spark)
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *documents.columns), 1)  # place in the permutation, 0 to 2^63
    kept = [c for c in documents.columns if c not in ("mix_tokens", "mix_pass", "mix_order")]
    counted = (documents.select(F.struct(*kept).alias("document"), F.col("source").cast("string").alias("_source"),
                                key.alias("_key"), token_count(F.col("text")).alias("mix_tokens"))
               .where("mix_tokens > 0"))
    counts = counted.select("_source", "_key", "mix_tokens").checkpoint()
    tokens = {r["_source"]: r["n"] for r in counts.groupBy("_source").agg(F.sum("mix_tokens").alias("n")).collect()}
    budget = sum(tokens.values()) if budget is None else budget
    shares = weights(tokens, find_exponent(tokens, budget, target_entropy, passes))
    plan = spark.createDataFrame(
        [(s, int(shares[s] * budget // n), shares[s] * budget % n, shares[s] * budget / n) for s, n in tokens.items()],
        "plan_source string, whole_passes int, room double, all_passes double")
    plan = F.broadcast(_with_last_key(counts, plan))

    copies = F.col("whole_passes") + F.when(F.col("_key") <= F.col("last_key"), 1).otherwise(0)
    taken = (counted.join(plan, F.col("_source").eqNullSafe(F.col("plan_source")))
             .withColumn("_copies", copies).where("_copies > 0")
             .withColumn("mix_pass", F.explode(F.expr("sequence(0, _copies - 1)"))))
    # Each whole pass has an order of its own; the last one keeps the order that it was cut in.
    place = F.when(F.col("mix_pass") == F.col("whole_passes"), F.col("_key")).otherwise(
        F.shiftrightunsigned(F.xxhash64("_key", "mix_pass"), 1)) / F.lit(float(2**63))
    return taken.withColumn("mix_order", (F.col("mix_pass") + place) / F.greatest("all_passes", F.lit(1e-12))).select(
        "document.*", "mix_tokens", "mix_pass", "mix_order")


def _with_last_key(counts: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with ``last_key``: up to this key documents join a source's last, partial pass."""
    block = F.shiftright("_key", 63 - BLOCK_BITS)
    in_order = Window.partitionBy("_source").orderBy("block")
    blocks = (counts.groupBy("_source", block.alias("block")).agg(F.sum("mix_tokens").alias("n"))
              .withColumn("before", F.sum("n").over(in_order) - F.col("n")))
    cut = (blocks.join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("plan_source")))
           .where("before <= room and room < before + n")
           .select(F.col("_source").alias("cut_source"), F.col("block").alias("cut_block"), (F.col("room") - F.col("before")).alias("left")))
    running = Window.partitionBy("_source").orderBy("_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (counts.join(F.broadcast(cut), F.col("_source").eqNullSafe(F.col("cut_source")) & (block == F.col("cut_block")))
            .withColumn("upto", F.sum("mix_tokens").over(running))
            .groupBy(F.col("cut_source"), "cut_block")
            .agg(F.max(F.when(F.col("upto") <= F.col("left"), F.col("_key"))).alias("in_block"))
            .select("cut_source", F.coalesce("in_block", F.shiftleft("cut_block", 63 - BLOCK_BITS) - 1).alias("last_key")))
    return plan.join(F.broadcast(last), F.col("plan_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mix of all sources reads, how often and in which order.

    The budget is the size of the corpus; small sources are raised until the first
    of them would be read more than four times."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(documents).drop("text")
