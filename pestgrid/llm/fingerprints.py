"""SimHash fingerprints of documents, and a search for fingerprints within a Hamming radius.

A text's terms are its pairs of neighbouring words. Every occurrence votes with
the 128 bits of its hash, weighted by the length of the words, for or against
each bit of the fingerprint; texts that share much of their wording so differ in
few bits. The search cuts fingerprints into one block more than the radius: two
fingerprints within it agree in at least one whole block, so a table per block
finds every one of them.

All of it is column functions: two 32-bit counters share a long, so 64 plain sums
count all votes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestgrid.session import shared_dir

BITS = 128
#: Fingerprints this many bits apart at most count as near.
RADIUS = 3
#: Rows next to each other in an order by id are handled in groups of about this many ...
GROUP_ROWS = 4096
#: ... or larger ones, so that the groups' bounds and first rows, which every task receives, stay about this few.
MOST_GROUPS = 100_000

LANES = "4294967297"  # 2^32 + 1: the lowest bit of either half of a long


def terms(text: Column) -> Column:
    """A long per pair of neighbouring words (the last word has a pair of its own): its hash and, in the last 4 bits, its weight."""
    words = F.split(text, r"\s+")
    return F.zip_with(words, F.slice(words, 2, 1_000_000_000), lambda w, after: F.shiftleft(F.xxhash64(w, after), 4)
                      .bitwiseOR(F.least(F.length(w), F.lit(15)).cast("long")))


def _votes() -> list[Column]:
    """64 sums, each with the votes for two bits, and the sum of all weights."""
    weight = F.expr("term & 15")
    sums = [F.sum(F.expr(f"(shiftrightunsigned(h{half}, {i}) & {LANES}) * (term & 15)")).alias(f"v{half}_{i}")
            for half in (0, 1) for i in range(32)]
    return [*sums, F.sum(weight).alias("weight")]


def _half(half: int) -> str:
    """The 64 bits of half a fingerprint as a long: those that more than half of the weight votes for."""
    low = [f"if(2 * (v{half}_{i} & 4294967295) > weight, {1 << i}L, 0L)" for i in range(32)]
    high = [f"if(2 * shiftrightunsigned(v{half}_{i}, 32) > weight, shiftleft(1L, {i + 32}), 0L)" for i in range(32)]
    return f"coalesce({' | '.join(low + high)}, 0L)"


def simhash(texts: DataFrame, keys: list[str], term_lists: str) -> DataFrame:
    """Fingerprints of several texts per row: ``keys`` and, for text ``which`` (0-based) of
    ``term_lists`` (an array of ``terms``), ``hi`` and ``lo``.

    ``keys`` must tell the rows apart. A text without terms has a fingerprint of zeros."""
    voted = (texts.select(*keys, F.posexplode(term_lists).alias("which", "own"))
             .select(*keys, "which", F.explode_outer("own").alias("term"))
             .select("*", F.xxhash64("term").alias("h0"), F.xxhash64("term", F.lit(1)).alias("h1"))
             .groupBy(*keys, "which").agg(*_votes()))
    return voted.select(*keys, "which", F.expr(_half(0)).alias("hi"), F.expr(_half(1)).alias("lo"))


def distance(hi: Column, lo: Column, other_hi: Column, other_lo: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(hi.bitwiseXOR(other_hi)) + F.bit_count(lo.bitwiseXOR(other_lo))


def count_near(fingerprints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For every distinct fingerprint (``hi``, ``lo``) of ``queries``, ``n_near``: how many rows of
    ``fingerprints`` are within the radius, itself included.

    Equal fingerprints are counted before they are compared, so copies cost nothing."""
    blocks = radius + 1
    if 64 % (blocks // 2 or 1) or blocks % 2:
        raise ValueError("the radius must give an even number of blocks that divides both halves evenly")
    width = 128 // blocks
    mask = (1 << width) - 1 if width < 64 else -1
    cut = F.array(*[F.shiftrightunsigned(half, i * width).bitwiseAND(F.lit(mask).cast("long"))
                    for half in ("hi", "lo") for i in range(blocks // 2)])
    counted = fingerprints.groupBy("hi", "lo").agg(F.count("*").alias("n")).withColumn("cut", cut)
    table = counted.select("hi", "lo", "n", "cut", F.posexplode("cut").alias("table", "block"))
    asked = (queries.select("hi", "lo").distinct().withColumn("cut", cut)
             .select(F.col("hi").alias("q_hi"), F.col("lo").alias("q_lo"), F.col("cut").alias("q_cut"), F.posexplode("cut").alias("table", "block")))
    # A pair that agrees in several blocks is counted in the first of them.
    first = F.expr("array_position(zip_with(cut, q_cut, (a, b) -> a = b), true) = table + 1")
    near = distance(F.col("hi"), F.col("lo"), F.col("q_hi"), F.col("q_lo")) <= radius
    return (asked.join(table, ["table", "block"]).where(near & first)
            .groupBy("q_hi", "q_lo").agg(F.sum("n").alias("n_near"))
            .select(F.col("q_hi").alias("hi"), F.col("q_lo").alias("lo"), "n_near"))


def _grouped(rows: DataFrame) -> DataFrame:
    """``rows`` with ``group``, a number that rises with the long ``at``, for about ``GROUP_ROWS`` rows each.

    The range of ``at`` is cut into equal parts, and a part that is still crowded is cut again, so
    far-off values do not press the others into one group. Only equal values stay together."""
    rows = rows.withColumn("group", F.shiftright("at", 63))  # -1 below zero, else 0
    share = max(GROUP_ROWS, rows.count() // MOST_GROUPS)
    while True:
        parts = F.when(F.col("low") < F.col("high"), F.ceil(F.col("n") / share)).otherwise(1)
        cells = (rows.groupBy("group").agg(F.count("*").alias("n"), F.min("at").cast("double").alias("low"), F.max("at").cast("double").alias("high"))
                 .withColumn("parts", F.when(F.col("n") > 2 * share, parts).otherwise(1)))
        before = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)  # at most about twice MOST_GROUPS rows
        cells = cells.withColumn("base", F.coalesce(F.sum("parts").over(before), F.lit(0))).drop("n").checkpoint()
        if cells.where("parts > 1").isEmpty():
            return rows
        part = F.expr("if(parts = 1, 0, least(parts - 1, floor((at - low) / (high - low) * parts)))")
        rows = (rows.join(F.broadcast(cells), "group").withColumn("group", (F.col("base") + part).cast("long"))
                .drop("low", "high", "parts", "base"))


def with_next(documents: DataFrame) -> DataFrame:
    """Each document beside the next in descending order of ``doc_id``; the first follows the last.

    Returns ``group``, ``doc_id``, ``text`` and ``next_text`` (null texts are empty). Null ids
    come last, as the lowest long; rows of equal id follow each other by the hash of their text.

    Ranges of ids are groups that are ordered on their own, so the texts are shuffled
    once and never all sorted together; each group also receives the row that follows it."""
    placed = _grouped(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                       F.coalesce(F.col("doc_id"), F.lit(-2**63)).cast("long").alias("at")))
    firsts = placed.groupBy("group").agg(F.max("at").alias("first_at"))
    everything = Window.orderBy(F.desc("group"))  # one row for each group
    firsts = firsts.select("first_at", F.coalesce(F.lag("group").over(everything), F.min("group").over(Window.partitionBy())).alias("guest_of"))
    hosted = (placed.join(F.broadcast(firsts), F.col("at") == F.col("first_at"), "left")
              .withColumn("place", F.explode(F.expr(
                  "filter(array(struct(group, false as guest), struct(guest_of as group, true as guest)), p -> p.group is not null)")))
              .select("doc_id", "text", "at", "place.group", "place.guest"))
    in_order = Window.partitionBy("group").orderBy("guest", F.desc("at"), F.xxhash64("text"))
    return (hosted.withColumn("next_text", F.lead("text").over(in_order)).where("not guest")
            .select("group", "doc_id", "text", "next_text"))


def _text_of(hi: str, lo: str) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(hi), 16, "0"), F.lpad(F.hex(lo), 16, "0")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half comes from the next
    document, how alike they are, and for every hundredth id the number of documents within the radius.

    Null and empty texts have a fingerprint of zeros. Equal texts have equal fingerprints."""
    shared_dir(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - half), F.substring(F.col("next_text"), F.lit(1), half))
    texts = (with_next(documents).withColumn("edited", edited)
             .select("group", F.monotonically_increasing_id().alias("row"), "doc_id", n_chars.cast("long").alias("n_chars"),
                     F.sha2("edited", 256).alias("edited_sha256"),
                     F.array(terms(F.col("text")), terms(F.col("edited")), terms(F.col("next_text"))).alias("own")))
    # Grouped by the key that the texts are already partitioned by, so the votes are not shuffled.
    keys = ["group", "row", "doc_id", "n_chars", "edited_sha256"]
    pick = lambda which, x: F.max(F.when(F.col("which") == which, F.col(x)))
    found = (simhash(texts, keys, "own").groupBy(*keys)
             .agg(*[pick(i, x).alias(f"{name}{x}") for i, name in enumerate(("", "edited_", "next_")) for x in ("hi", "lo")])
             .checkpoint())
    near = count_near(found, found.where("doc_id % 100 = 0"))
    likeness = lambda other: 1 - distance(F.col("hi"), F.col("lo"), F.col(f"{other}_hi"), F.col(f"{other}_lo")) / BITS
    return (found.join(near, ["hi", "lo"], "left").select(
        "doc_id", "n_chars", "edited_sha256", _text_of("hi", "lo").alias("fingerprint"),
        _text_of("edited_hi", "edited_lo").alias("edited_fingerprint"),
        likeness("edited").alias("near_edited"), likeness("next").alias("near_next"),
        F.when(F.col("doc_id") % 100 == 0, F.col("n_near")).alias("n_near")))
