"""Near duplicates by BagMinHash: weighted Jaccard similarity of word shingles.

A text is a bag of shingles (runs of five words) with counts. Every shingle runs a
Poisson process for each level of its weight (0-1, 1-2, 2-4, 4-8 ...); each event
has a time, a place within the level and a component of the signature, and counts
if its place is below the shingle's count. A component keeps its earliest event,
so two bags agree in it with probability equal to their weighted Jaccard
similarity, whatever their sizes.

Signatures are cut into bands. Documents that share a band are compared with one
document of it, on their whole bags, and links join documents into classes. Where a
band still holds several classes, an exact similarity join looks for links between
them: similar bags share one of their rarest shingles. Only documents of different
classes are compared, until every such pair has been.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.llm import hashing
from pestgrid.session import fresh_dir, shared_dir

SHINGLE_WORDS = 5
SIMILAR = 0.8
#: 32 bands of 4 components miss a pair of similarity 0.8 once in 20 million.
BANDS, BAND_SIZE = 32, 4
COMPONENTS = BANDS * BAND_SIZE
#: Counters that tell rare shingles from frequent ones. Shingles that share one only cost time.
COUNTERS = 1 << 20
#: Bits that tell texts of interest from others, 8 MB for every task. Texts that share one only cost time.
MARKS = 1 << 26
#: Bytes of text signed or compared at a time: the numbers beside them take some hundred times as much.
SLICE_BYTES = 1 << 20
#: Members of a group that all others are compared with in the first round, and the growth from round to round.
PIVOTS = 32


def bags(words: hashing.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of a slice of texts: row, hash (sorted within the row) and count.

    A text of fewer words than a shingle is one shingle; one without words has none."""
    at, shingle = words.windows(SHINGLE_WORDS)
    row = words.rows()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    row = np.concatenate([row, short])
    shingle = np.concatenate([shingle, hashing.ranges(words.hash, words.first[short], words.first[short + 1])])
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    first = np.flatnonzero(new)
    return row[first], shingle[first], np.diff(np.append(first, len(row)))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def signatures(row: np.ndarray, shingles: np.ndarray, counts: np.ndarray, rows: int) -> np.ndarray:
    """BagMinHash signatures of many bags at once: rows x components, each a hash of the earliest event.

    Rows without shingles have zeros."""
    # Level 0 holds weights up to 1; level j those from 2^(j-1) to 2^j, at that many events per unit of time.
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(shingles)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.where(level > 0, low, 1.0)
    state = hashing.mixed(shingles[item] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    weight, home = counts[item], row[item]
    time = -np.log(_uniform(state)) / rate
    earliest = np.full(rows * COMPONENTS, np.inf)
    event = np.zeros(rows * COMPONENTS, dtype=np.uint64)
    # By this time almost every component has an event; rows where one has not go on for longer.
    total = np.bincount(row, weights=counts, minlength=rows)
    limit = COMPONENTS * (np.log(COMPONENTS) + 1) / np.maximum(total, 1)
    now = np.flatnonzero(time <= limit[home])
    while True:
        while len(now):
            drawn = hashing.mixed(state[now] ^ np.uint64(0xD1B54A32D192ED03))
            inside = low[now] + rate[now] * _uniform(hashing.mixed(drawn + np.uint64(1))) <= weight[now]
            component = home[now] * COMPONENTS + (drawn % np.uint64(COMPONENTS)).astype(np.int64)
            better = np.flatnonzero(inside & (time[now] < earliest[component]))
            better = better[np.argsort(-time[now[better]], kind="stable")]  # the earliest is written last
            earliest[component[better]], event[component[better]] = time[now[better]], drawn[better]
            state[now] = hashing.mixed(state[now] + np.uint64(0x9E3779B97F4A7C15))
            time[now] -= np.log(_uniform(state[now])) / rate[now]
            now = now[time[now] <= limit[home[now]]]
        open_rows = (total > 0) & np.isinf(earliest.reshape(rows, COMPONENTS)).any(axis=1)
        if not open_rows.any():
            return event.reshape(rows, COMPONENTS)
        limit[open_rows] *= 2
        now = np.flatnonzero(open_rows[home])
        now = now[time[now] <= limit[home[now]]]


def bag_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles and counts of every text of a column, in order."""
    for words in hashing.split(texts, slice_bytes=SLICE_BYTES):
        row, shingle, n = bags(words)
        border = np.searchsorted(row, np.arange(len(words.counts) + 1))
        for first, end in zip(border[:-1], border[1:], strict=True):
            yield shingle[first:end], n[first:end]


def banded(texts: DataFrame) -> DataFrame:
    """``text_id`` and the hashes of the signature's ``bands``, for the texts that have words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashing.split(batch.column(1), slice_bytes=SLICE_BYTES):
                worded = np.flatnonzero(words.counts)
                signed = signatures(*bags(words), len(words.counts))[worded].ravel()
                start = np.arange(0, len(signed), BAND_SIZE)
                # Values of different bands must not meet.
                place = np.tile(np.arange(BANDS, dtype=np.uint64), len(worded))
                bands = hashing.mixed(hashing.ranges(signed, start, start + BAND_SIZE) + place).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32)), pa.array(bands))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(words.row + worded)), lists], ["text_id", "bands"])

    return texts.select("text_id", "text").mapInArrow(sign, "text_id binary, bands array<long>").dropDuplicates(["text_id"])


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of texts whose bags have a weighted Jaccard similarity of ``SIMILAR`` or more."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for (s_a, n_a), (s_b, n_b) in zip(bag_of(batch.column(2)), bag_of(batch.column(3)), strict=True):
                _, at_a, at_b = np.intersect1d(s_a, s_b, assume_unique=True, return_indices=True)
                both = np.minimum(n_a[at_a], n_b[at_b]).sum()
                keep.append(both >= SIMILAR * (n_a.sum() + n_b.sum() - both) - 1e-9)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: texts.select(F.col("text_id").alias(x), F.col("text").alias(f"text_{x}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(verify, "a binary, b binary"))


def _stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read back: compressed, and no lost executor repeats earlier steps."""
    path = fresh_dir(rows.sparkSession, "near-duplicates")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _digest(text: Column) -> Column:
    """What names a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def sifted(rows: DataFrame, text_ids: DataFrame, inside: bool) -> DataFrame:
    """The ``rows`` whose ``text`` may be one of ``text_ids`` (all that are, and few others), or those that
    surely are none (``inside`` false). Only bits travel, the texts stay where they are read."""
    mark = lambda text_id: F.pmod(F.xxhash64(text_id), F.lit(MARKS)) + 1
    marks = (text_ids.select(mark(F.col("text_id")).alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")))
    own = mark(_digest(F.col("document.text")))
    place = F.bitmap_bit_position(own).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("marks.bits"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
    return (rows.alias("document").join(F.broadcast(marks).alias("marks"), F.bitmap_bucket_number(own) == F.col("marks.bucket"), "left")
            .where(found if inside else ~found).select("document.*"))


def _components(links: DataFrame) -> DataFrame:
    """``text_id`` and ``class`` (its lowest linked text) for every linked text: hooking and
    pointer jumping, in rounds that grow with the logarithm of a class's diameter."""
    both = _stored(links.union(links.select("b", "a")).toDF("text_id", "other").distinct())
    label = _stored(both.groupBy("text_id").agg(F.least("text_id", F.min("other")).alias("class")))
    while True:
        seen = label.select(F.col("text_id").alias("other"), F.col("class").alias("seen"))
        hooked = both.join(seen, "other").groupBy("text_id").agg(F.min("seen").alias("near"))
        # What a text learns is passed on to the text that its class is named after, and read back from it.
        told = (label.join(hooked, "text_id").select(F.col("class").alias("text_id"), "near")
                .union(hooked).groupBy("text_id").agg(F.min("near").alias("near")))
        lower = label.join(told, "text_id", "left").select("text_id", F.least("class", "near").alias("class"), F.col("class").alias("was"))
        jump = lower.select(F.col("text_id").alias("class"), F.col("class").alias("root"))
        new = _stored(lower.join(jump, "class", "left").select("text_id", F.coalesce("root", "class").alias("class"), "was"))
        if new.where("class != was").isEmpty():
            return new.select("text_id", "class")
        label = new.drop("was")


def _elements(words: hashing.Words) -> tuple[np.ndarray, np.ndarray]:
    """The bags of a slice of texts as sets: row and hash, the k-th copy of a shingle being an element of its own."""
    row, shingle, n = bags(words)
    copy = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(row, n), hashing.mixed(np.repeat(shingle, n) + copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def rarest(texts: DataFrame) -> DataFrame:
    """Groups such that every similar pair of texts shares one: ``key``, ``text_id``, ``size`` of the
    bag and ``place`` of the key in it, from 0.

    In any common order of elements, the first that two similar bags share is among the first fifth
    of the larger bag, and among the first ninth of the smaller. Rare elements come first."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for words in hashing.split(batch.column(0), slice_bytes=SLICE_BYTES):
                n += np.bincount((_elements(words)[1] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["counter", "n"])

    rows = texts.select("text").mapInArrow(tally, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counted = np.zeros(COUNTERS, dtype=np.int64)
    counted[rows.column("counter").to_numpy()] = rows.column("n").to_numpy()
    frequency = texts.sparkSession.sparkContext.broadcast(counted)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashing.split(batch.column(1), slice_bytes=SLICE_BYTES):
                row, element = _elements(words)
                order = np.lexsort((element, frequency.value[(element % np.uint64(COUNTERS)).astype(np.int64)], row))
                row, element = row[order], element[order]
                sizes = np.bincount(row, minlength=len(words.counts))
                place, size = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row], sizes[row]
                chosen = place <= (1 - SIMILAR) * size + 1e-6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(element[chosen].view(np.int64)), batch.column(0).take(pa.array(words.row + row[chosen])),
                     pa.array(size[chosen]), pa.array(place[chosen])], ["key", "text_id", "size", "place"])

    return texts.select("text_id", "text").mapInArrow(choose, "key long, text_id binary, size long, place long")


def _join_classes(links: DataFrame, texts: DataFrame) -> DataFrame:
    """Classes by ``links`` and all further links among ``texts``.

    In each round some members of every group (pivots) are compared with all members of other
    classes. Their number grows until a group is one class or all its members were pivots."""
    groups = _stored(rarest(texts))
    near = F.col("place") <= (1 - SIMILAR) / (1 + SIMILAR) * F.col("size") + 1e-6
    # If the key is the first element that two bags share, they share no more than what follows it in either.
    common = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    classes, pivots = _components(links), PIVOTS
    compared = None
    while True:
        classed = groups.join(classes, "text_id", "left").withColumn("class", F.coalesce("class", "text_id"))
        still = (classed.groupBy("key").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"), F.max(near).alias("any"))
                 .where("low != high and any").select("key", "n"))
        if compared is not None:  # groups that were compared in full are done
            still = still.where(F.col("n") > compared)
        groups = _stored(classed.drop("class").join(still.select("key"), "key", "left_semi"))
        if groups.isEmpty():
            return classes
        members = _stored(classed.join(still, "key"))
        # The same texts are pivots in all their groups, so that few pairs come up twice.
        chance = F.shiftrightunsigned(F.xxhash64("text_id"), 11) / float(2**53)
        side = lambda rows, x: rows.select("key", *[F.col(c).alias(f"{c}_{x}") for c in ("text_id", "class", "size", "place")])
        pairs = (side(members.where(chance * F.col("n") < pivots), "a").join(side(members, "b"), "key")
                 .where("class_a != class_b").where(common >= SIMILAR * (F.col("size_a") + F.col("size_b") - common) - 1e-6)
                 .select(F.least("text_id_a", "text_id_b").alias("a"), F.greatest("text_id_a", "text_id_b").alias("b")).distinct())
        found = _stored(similar(pairs, texts))
        if not found.isEmpty():
            links = links.union(found)
            classes = _components(links)
        compared, pivots = pivots, pivots * PIVOTS


def text_classes(texts: DataFrame) -> DataFrame:
    """Classes among texts (``text_id``, a binary digest, and ``text``): ``text_id`` and
    ``class``, for those that have a near duplicate of another wording.

    A band's members are compared with the one that meets most others over all bands: the
    original among its edited copies. Only bands that stay divided need more."""
    members = _stored(banded(texts)).select("text_id", F.explode("bands").alias("value"))
    # Most bands hold one text and end here.
    shared = members.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    open_bands = _stored(members.join(shared, "value"))
    # Only texts in a shared band are needed again.
    met = _stored(open_bands.groupBy("text_id").agg(F.sum("n").alias("met")))
    candidates = _stored(sifted(texts, met, inside=True).dropDuplicates(["text_id"]))
    leaders = (open_bands.join(met, "text_id").groupBy("value").agg(F.max(F.struct("met", "text_id")).alias("best"))
               .select("value", F.col("best.text_id").alias("leader")))
    led = _stored(open_bands.join(leaders, "value"))
    pairs = led.where("text_id != leader").select(F.col("leader").alias("a"), F.col("text_id").alias("b")).distinct()
    links = _stored(similar(pairs, candidates))
    classes = _components(links)
    # In a band of two all pairs were compared.
    divided = (led.where("n > 2").join(classes, "text_id", "left").withColumn("class", F.coalesce("class", "text_id"))
               .groupBy("value").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high"))
    apart = _stored(led.join(divided, "value", "left_semi").select("text_id").distinct())
    if apart.isEmpty():
        return classes
    return _join_classes(links, candidates.join(apart, "text_id", "left_semi"))


def _classes_of(documents: DataFrame) -> DataFrame:
    """:func:`text_classes` of the ``text`` column."""
    shared_dir(documents.sparkSession)
    return text_classes(documents.where("text is not null").select(_digest(F.col("text")).alias("text_id"), "text"))


def classify(documents: DataFrame) -> DataFrame:
    """``documents`` with ``class_id``, the digest that names a document's class of near duplicates.

    Equal texts are one text from the start, so copies cost nothing. Texts without words
    (null, empty) are only duplicates of each other if equal; null counts as empty."""
    classes = _classes_of(documents)
    rows = documents.select(F.struct(*[c for c in documents.columns if c != "class_id"]).alias("document"), _digest(F.col("text")).alias("text_id"))
    return (rows.join(classes, "text_id", "left")
            .select("document.*", F.lower(F.hex(F.coalesce("class", "text_id"))).alias("class_id")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return classify(documents).select("doc_id", "class_id")


def keep_one_each(documents: DataFrame) -> DataFrame:
    """One document of each class, all columns unchanged: the one of lowest ``doc_id``, then of
    lowest text digest. Of rows equal in both one stays.

    Most documents are the only one of their class and stay without being moved."""
    names = lambda rows: rows.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), _digest(F.col("text")).alias("text_id"))
    classed = _stored(names(documents).join(_classes_of(documents), "text_id", "left").select("id", "text_id", F.coalesce("class", "text_id").alias("class")))
    chosen = _stored(classed.groupBy("class").agg(F.min(F.struct("id", "text_id")).alias("best"), F.count("*").alias("n")))
    shared = _stored(classed.join(chosen.where("n > 1"), "class").select("text_id").distinct())
    best = chosen.select("best.*").alias("chosen")
    is_best = ((F.coalesce("document.doc_id", F.lit(2**63 - 1)) == F.col("chosen.id"))
               & (_digest(F.col("document.text")) == F.col("chosen.text_id")))
    moved = sifted(documents, shared, inside=True).alias("document").join(best, is_best, "left_semi").dropDuplicates(["doc_id", "text"])
    return sifted(documents, shared, inside=False).unionByName(moved)
