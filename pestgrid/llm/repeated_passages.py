"""Substring deduplication: remove passages that occur elsewhere word for word.

A passage counts from ``window`` words on. Any run of that many words holds a whole
fixed block of ``anchor`` words, wherever the blocks start, so only the blocks of each
text are indexed and every rolling run of ``anchor`` words probes them. A block that
is met more than once is an anchor hit; the windows around hits are then compared
as a whole, and overlapping repeated windows merge into maximal repeats.

Equal texts are indexed once, with the number of their copies, and dealt out into parts
of a few megabytes. A part sends each bucket of hashes one row of packed numbers, in which
a hash stands at most twice, and gets back those that repeat. So a passage that occurs in
very many texts is a few numbers for each part, not a row for each place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.llm import hashing

WINDOW = 35
#: Bytes of text per part, and per bucket of hashes, about: both fit easily in a task.
PART_BYTES, BUCKET_BYTES = 2 << 20, 8 << 20

PACKED = "bucket long, part long, probes binary, asked binary"
REPEATED = "part long, bucket long, repeated binary"


def _twice_at_most(values: np.ndarray) -> np.ndarray:
    """The values sorted, each kept up to twice: enough to see that it repeats."""
    values = np.sort(values)
    return values[np.concatenate([np.ones(min(2, len(values)), dtype=bool), values[2:] != values[:-2]])]


def _packed(part: int, probes: np.ndarray, probe_buckets: np.ndarray, asked: np.ndarray, asked_buckets: np.ndarray) -> pa.Table:
    """One row for each bucket that a part has hashes for."""
    used = np.unique(probe_buckets)  # what is asked was probed

    def cut(values: np.ndarray, buckets: np.ndarray) -> pa.Array:
        order = np.argsort(buckets, kind="stable")
        values, at = values[order], np.searchsorted(buckets[order], np.append(used, np.iinfo(np.int64).max))
        return pa.array([values[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())

    return pa.table([pa.array(used), pa.array(np.full(len(used), part)), cut(probes, probe_buckets), cut(asked, asked_buckets)],
                    names=["bucket", "part", "probes", "asked"])


def _repeating(packed: DataFrame, width: type) -> DataFrame:
    """For every part, those of the hashes it asked about that were probed more than once."""

    def answer(group: pa.Table) -> pa.Table:
        counted = np.sort(np.concatenate([np.frombuffer(x, width) for x in group["probes"].to_pylist()]))
        again = np.unique(counted[1:][counted[1:] == counted[:-1]])
        found = [np.intersect1d(np.frombuffer(x, width), again, assume_unique=True) for x in group["asked"].to_pylist()]
        answers = pa.table([group["part"], group["bucket"], pa.array([x.tobytes() for x in found], pa.binary())], names=["part", "bucket", "repeated"])
        return answers.filter(pa.array([len(x) > 0 for x in found], pa.bool_()))

    return packed.groupBy("bucket").applyInArrow(answer, REPEATED)


def _contains(hashes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which hashes are among the sorted ``found``."""
    return found[np.minimum(np.searchsorted(found, hashes), len(found) - 1)] == hashes if len(found) else np.zeros(len(hashes), dtype=bool)


class _Part:
    """The texts of one part, a slice of whole texts at a time."""

    def __init__(self, table: pa.Table) -> None:
        self.copies = table["copies"].to_numpy()
        self.texts = table["text"]

    def runs(self, length: int) -> Iterator[tuple[hashing.Words, np.ndarray, np.ndarray, np.ndarray]]:
        """Words, and of every run of ``length`` words its first word, hash and row in the part."""
        for words in hashing.split(self.texts):
            at, run = words.windows(length)
            yield words, at, run, words.row + (words.rows()[at] if len(at) else at)


def repeated_windows(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """For every part of ``texts`` (``part``, ``text``, ``copies``) the hashes of its windows that start anywhere else too."""
    anchor = (window + 1) // 2
    # Anchors are told apart by their bucket and half of their hash; the windows around them by a whole
    # hash and their bucket, which comes from another hash, so that chance matches stay out at any size.
    bucket = lambda hashes: ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    key = lambda hashes: (bucket(hashes) << 32) | hashes.astype(np.uint32).astype(np.int64)

    def probe(part: tuple, table: pa.Table) -> pa.Table:
        own, probes, blocks = _Part(table), [], []
        for words, at, run, row in own.runs(anchor):
            probes += [run, run[own.copies[row] > 1]]
            blocks.append(run[(at - words.first[row - words.row]) % anchor == 0])
        probes, blocks = _twice_at_most(np.concatenate(probes)), np.unique(np.concatenate(blocks))
        # Equal lower halves within a bucket are one question.
        _, one = np.unique(key(blocks), return_index=True)
        blocks = blocks[one]
        return _packed(part[0].as_py(), probes.astype(np.uint32), bucket(probes), blocks.astype(np.uint32), bucket(blocks))

    def compare(part: tuple, table: pa.Table, hits: pa.Table) -> pa.Table:
        found = [(b << 32) | np.frombuffer(x, np.uint32).astype(np.int64) for b, x in zip(hits["bucket"].to_pylist(), hits["repeated"].to_pylist(), strict=True)]
        found = np.sort(np.concatenate([np.zeros(0, dtype=np.int64), *found]))
        own, runs, others = _Part(table), [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)]
        for words in hashing.split(own.texts):
            at, run = words.windows(anchor)
            row = words.rows()[at] if len(at) else at
            hit = at[((at - words.first[row]) % anchor == 0) & _contains(key(run), found)]
            near = np.zeros(len(words.hash) + 1, dtype=np.int32)
            np.add.at(near, np.maximum(hit + anchor - window, 0), 1)
            np.add.at(near, hit + 1, -1)
            at, run = words.windows(window)
            chosen = np.cumsum(near)[at] > 0
            at, run = at[chosen], run[chosen]
            other = hashing.ranges(hashing.mixed(words.hash), at, at + window)
            copied = own.copies[words.row + (words.rows()[at] if len(at) else at)] > 1
            runs += [run, run[copied]]
            others += [other, other[copied]]
        runs, others = np.concatenate(runs), np.concatenate(others)
        order = np.argsort(runs, kind="stable")
        runs, others = runs[order], others[order]
        second = np.concatenate([np.zeros(min(1, len(runs)), dtype=bool), runs[1:] == runs[:-1]])
        third = second & np.concatenate([np.zeros(min(1, len(runs)), dtype=bool), second[:-1]])
        home = (others % np.uint64(buckets)).astype(np.int64)
        return _packed(part[0].as_py(), runs[~third], home[~third], runs[~second], home[~second])

    hits = _repeating(texts.groupBy("part").applyInArrow(probe, PACKED), np.uint32)
    return _repeating(texts.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(compare, PACKED), np.uint64)


def remove_repeats(documents: DataFrame, keys: list[str], window: int = WINDOW, kept: Column | None = None) -> DataFrame:
    """One row per document: ``keys``, ``kept_text`` (the words left, joined by single
    spaces), ``n_words`` and ``n_removed``.

    Each word inside a run of ``window`` words that also starts anywhere else, in the same
    document or another, is removed; all copies lose it. Words are separated by ASCII white
    space. Null, empty and short texts lose nothing.

    ``kept``, a column made from ``kept_text``, takes its place where the text itself isn't needed."""
    size = documents.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    buckets, parts = 1 + size // BUCKET_BYTES, 1 + size // PART_BYTES
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.unhex(F.md5(text)).alias("text_id"), F.struct(*keys).alias("key"), text.alias("text"))
    # All steps read the same parts of the distinct texts, so these are shuffled once.
    texts = (rows.groupBy("text_id").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
             .withColumn("part", F.pmod(F.xxhash64("text_id"), F.lit(parts))))

    def clean(table: pa.Table, repeats: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([np.zeros(0, dtype=np.uint64), *[np.frombuffer(x, np.uint64) for x in repeats["repeated"].to_pylist()]]))
        left, n_words, n_removed = [], [], []
        for words in hashing.split(table["text"]):
            at, run = words.windows(window)
            at = at[_contains(run, found)]
            change = np.zeros(len(words.hash) + 1, dtype=np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            stays, data = np.cumsum(change)[:-1] == 0, words.data.tobytes()
            for first, end in zip(words.first[:-1], words.first[1:], strict=True):
                own = first + np.flatnonzero(stays[first:end])
                left.append(b" ".join([data[a:b] for a, b in zip(words.start[own].tolist(), words.end[own].tolist(), strict=True)]).decode())
                n_words.append(end - first)
                n_removed.append(end - first - len(own))
        return pa.table([table["text_id"], pa.array(left, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                        names=["text_id", "kept_text", "n_words", "n_removed"])

    repeats = repeated_windows(texts, window, buckets)
    cleaned = (texts.groupBy("part").cogroup(repeats.groupBy("part"))
               .applyInArrow(clean, "text_id binary, kept_text string, n_words long, n_removed long")
               .select("text_id", (F.col("kept_text") if kept is None else kept).alias("kept_text"), "n_words", "n_removed"))
    return rows.select("text_id", "key").join(cleaned, "text_id").select("key.*", "kept_text", "n_words", "n_removed")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages of 35 and more words that occur elsewhere."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    cleaned = remove_repeats(documents, ["doc_id"], kept=F.sha2("kept_text", 256))
    return cleaned.select("doc_id", "n_words", "n_removed", F.col("kept_text").alias("kept_sha256"))
