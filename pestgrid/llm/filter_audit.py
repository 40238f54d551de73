"""How filters interact: what each removes in every possible order, and its fair share of the removals.

With n filters there are n! orders, but only 2^n sets of filters already applied. These sets form
a lattice, and an order is a path through it. What a filter removes depends only on the set before
it, so one count for each edge answers every order. Counting the paths that reach an edge from the
start and those that leave it to the end gives the edge's weight in the sum over all orders.

The documents are reduced to one row for each part and combination of failed filters; all work on
orders starts from those few rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A document's words, told apart by ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
LAST_ID = 2**63 - 1


def quality_failures(text: Column) -> dict[str, Column]:
    """Failure conditions of the text filters: too short, repetitive, shouting, and holding markup characters."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    # Both counts come from one list of words.
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    return {
        "A": F.exists(counts, lambda n: n["all"] < 100),
        "B": F.exists(counts, lambda n: 100 * n["distinct"] < 80 * n["all"]),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_sets(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (language) and ``failed``, the set of filters that they fail, as bits in the
    order of the filters: ``n``, and how many of them are labelled good and toxic.

    The last filter, E, fails texts that a document with a smaller id has too."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    own = F.coalesce("doc_id", F.lit(LAST_ID)).alias("id")
    # The first document of each text is found before any join, so that a very frequent text meets in no task.
    first = (documents.select(digest.alias("first_digest"), own).groupBy("first_digest").agg(F.min("id").alias("first_id")))
    failures = quality_failures(F.coalesce("text", F.lit(""))).values()
    bits = sum((F.when(failure, 1 << i).otherwise(0) for i, failure in enumerate(failures)), F.lit(0))
    marked = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = documents.select(F.coalesce("lang", F.lit("")).alias("part"), "doc_id", own, digest.alias("digest"), bits.alias("bits"))
    repeated = F.when(F.col("first_id").isNull(), 1 << len(failures)).otherwise(0)
    return (rows.join(marked, F.col("doc_id") == F.col("labelled_id"), "left")
            .join(first, (F.col("id") == F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left")
            .groupBy("part", (F.col("bits") + repeated).alias("failed"))
            .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))


def lattice(filters: int) -> list[tuple[int, int, int]]:
    """Every edge of the subset lattice: filters applied before, the filter's bit, and the orders through the edge."""
    states = range(1 << filters)
    reach, leave = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    edges = [(state, 1 << i) for state in states for i in range(filters) if not state >> i & 1]
    for state, bit in edges:  # smaller sets come first
        reach[state | bit] += reach[state]
    for state, bit in reversed(edges):
        leave[state] += leave[state | bit]
    return [(state, bit, reach[state] * leave[state | bit]) for state, bit in edges]


def interactions(failed: DataFrame, names: str) -> DataFrame:
    """Every part, order of the filters and step, with what the step's filter does there.

    ``failed`` counts documents as :func:`failed_sets` does; ``names`` has a letter for each filter.
    Every part lists all orders, also where nothing is removed; without documents there are no parts."""
    both = lambda a, b: F.col(a).bitwiseAND(F.col(b))
    open_before, fails = both("failed", "state") == 0, both("failed", "bit") != 0
    total = lambda condition, n="n": F.coalesce(F.sum(F.when(condition, F.col(n))), F.lit(0))
    # A part has at most one row for each set of filters, so this pairs the sets with the edges, not documents.
    edges = F.array(*[F.struct(F.lit(s).alias("state"), F.lit(b).alias("bit"), F.lit(o).alias("orders")) for s, b, o in lattice(len(names))])
    counted = (failed.select("*", F.inline(edges)).groupBy("part", "state", "bit", "orders").agg(
                   total(open_before & ~fails).alias("kept"), total(open_before & fails).alias("removed"),
                   total(~open_before & fails).alias("redundant"), total(F.col("failed") == F.col("bit")).alias("unique_fails"),
                   total(open_before & fails, "good").alias("good_lost"), total(open_before & fails, "toxic").alias("toxic_lost")))
    # A filter has 2^(n-1) edges in a part.
    shapley = F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "bit"))
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(names[j] for j in order), step, before, 1 << i))
            before |= 1 << i
    steps = F.broadcast(failed.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, bit int"))
    return (counted.withColumn("shapley", shapley).join(steps, ["state", "bit"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language's documents, in all 120 orders.

    A null text counts as empty, a null language as its own part with an empty name, and a null id as
    the largest. Of rows that are equal in id and text none is the repeat of the other."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality", "toxic")
    return interactions(failed_sets(documents, labels), "ABCDE")
