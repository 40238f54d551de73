"""Benchmark decontamination: find evaluation text inside training documents.

Every run of ``window`` consecutive words of an evaluation item is hashed into a
small table that every task receives; each document's word windows are looked
up in it and a match is verified word for word. Documents of which a sizeable
share is evaluation text can then be dropped.

Words are runs of digits, ASCII letters (lower-cased) and non-ASCII characters.
An item shorter than the window, but not empty, counts as one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
#: A document is contaminated when at least one in this many of its words is evaluation text.
ONE_WORD_IN = 20
#: Windows of evaluation text that are sent to every task (a few hundred bytes each);
#: with more of them the lookup becomes a shuffled join.
BROADCAST_WINDOWS = 500_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: ``gram`` (words), ``gram_hash``, ``gram_len``, ``item_ids``.

    ``items`` has ``item_id`` and ``text``; items without words give no window."""
    worded = (items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
              .where(F.size("words") > 0)
              .withColumn("gram_len", F.least(F.size("words"), F.lit(window))))
    grams = worded.select("item_id", "gram_len", F.explode(F.expr(
        "transform(sequence(1, size(words) - gram_len + 1), i -> slice(words, i, gram_len))")).alias("gram"))
    return (grams.groupBy("gram", "gram_len").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("gram_hash", F.xxhash64("gram")))


def find_contamination(documents: DataFrame, items: DataFrame, keys: list[str], window: int = WINDOW) -> DataFrame:
    """One row per row of ``documents``: the ``keys`` columns, ``n_words``, ``n_hit``
    (words inside any evaluation window), ``spans`` (matched word ranges, 0-based,
    end exclusive), ``items`` (sorted ids of the matched items) and ``contaminated``.

    Null and wordless texts have no words and no hits; repeated rows and repeated
    keys each keep their own row; an item without an id still counts its words."""
    spark = documents.sparkSession
    grams = item_windows(items, window)
    by_length = {r["gram_len"]: r["n"] for r in grams.groupBy("gram_len").agg(F.count("*").alias("n")).collect()}
    lengths = sorted(by_length)  # at most ``window`` values

    held = [F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)]
    worded = (documents.select(*held, words_of(F.col("text")).alias("words"))
              .withColumn("row", F.monotonically_increasing_id())
              .withColumn("n_words", F.size("words")))
    # The first entry stands for the document itself, so that one without a match keeps its row. Only a
    # window's own words travel with it, so the work grows with a text's length and not with its square.
    probes = ["array(cast(array() as array<string>))"]
    segment_start, starts = F.lit(1), F.lit(0)
    for n in lengths:
        probes.append(f"if(n_words >= {n}, transform(sequence(1, greatest(n_words - {n - 1}, 1)), i -> slice(words, i, {n})), "
                      "cast(array() as array<array<string>>))")
        starts = F.when(F.col("gram_len") == n, segment_start).otherwise(starts)
        segment_start = segment_start + F.greatest(F.col("n_words") - (n - 1), F.lit(0))
    looked_up = (worded.select("row", *[f"key_{i}" for i in range(len(keys))], "n_words", F.posexplode(F.expr(f"concat({', '.join(probes)})")).alias("at", "own"))
                 .withColumn("gram_hash", F.xxhash64("own")))
    if sum(by_length.values()) <= BROADCAST_WINDOWS:
        grams = F.broadcast(grams)
    start = F.col("at") - starts
    is_hit = F.coalesce((F.col("at") > 0) & (F.col("gram") == F.col("own")), F.lit(False))
    matched = (looked_up.join(grams, "gram_hash", "left")
               .where((F.col("at") == 0) | F.col("gram").isNotNull())
               .withColumn("start", F.when(F.col("at") > 0, start).otherwise(0))
               .select("row", *[f"key_{i}" for i in range(len(keys))], "n_words",
                       F.when(is_hit, F.struct(F.col("start"), (F.col("start") + F.col("gram_len")).alias("end"))).alias("span"),
                       F.when(is_hit, F.col("item_ids")).alias("item_ids")))
    grouped = (matched.groupBy("row", *[f"key_{i}" for i in range(len(keys))], "n_words")
               .agg(F.array_sort(F.collect_list("span")).alias("spans"),
                    F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("items")))
    n_hit = F.expr("""aggregate(spans, named_struct('n', 0, 'upto', 0),
        (a, s) -> named_struct('n', a.n + greatest(0, s.end - greatest(a.upto, s.start)),
                               'upto', greatest(a.upto, s.end)), a -> a.n)""")
    return (grouped.withColumn("n_hit", n_hit)
            .select(*[F.col(f"key_{i}").alias(k) for i, k in enumerate(keys)],
                    F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                    "spans", "items",
                    ((F.col("n_hit") > 0) & (ONE_WORD_IN * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without the contaminated ones, all columns unchanged.

    The verdict depends on the text alone, so it travels back by the text's digest."""
    digest = lambda text: F.sha2(F.coalesce(text, F.lit("")), 256)
    keyed = documents.select("text", digest(F.col("text")).alias("text_digest"))
    dirty = (find_contamination(keyed, items, ["text_digest"], window)
             .where("contaminated").select("text_digest").distinct().alias("dirty"))
    return documents.alias("document").join(dirty, digest(F.col("document.text")) == F.col("dirty.text_digest"), "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation text in every document: counts, a digest of the matched items, the verdict."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_contamination(documents, items, ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")
