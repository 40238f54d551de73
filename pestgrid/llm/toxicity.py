"""Toxicity by nearest labelled examples.

Texts are TF-IDF vectors over words that labelled examples show to be telling. A text's nearest examples are found by exact cosine
in an inverted index whose posting lists carry the highest weight of each block
of examples: blocks that cannot reach the k-th best similarity are never scored.
Neighbours vote by distance; their ids are the evidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.llm import hashing, sampling

#: About this many labelled examples are indexed.
EXAMPLES = 20_000
#: A word is telling if at least this many examples have it, toxic ones this many times as
#: often as the others, and by a G test (one degree of freedom) not by chance.
LEAST_EXAMPLES = 3
LEAST_RATIO = 12
LEAST_G = 20.0
NEIGHBOURS = 15
BLOCK = 64
#: Weight of the overall rate in a vote, in neighbours at no distance.
PRIOR_VOTES = 0.5
#: From this score on a text counts as toxic.
TOXIC_FROM = 0.7


def term_counts(texts: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per text: its place, its distinct terms and their counts; only ``known`` terms (sorted) if given."""
    for words in hashing.split(texts, hashing.LETTERS, fold=True):
        term, row = words.hash, words.rows()
        if known is not None:
            at = np.searchsorted(known, term)
            at[at == len(known)] = 0
            hit = known[at] == term if len(known) else np.zeros(len(term), dtype=bool)
            term, row = at[hit], row[hit]
        order = np.lexsort((term, row))
        term, row = term[order], row[order]
        new = np.ones(len(term), dtype=bool)
        new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        counts = np.diff(np.append(at, len(term)))
        border = np.searchsorted(row[at], np.arange(len(words.first)))
        for i in range(len(words.first) - 1):
            own = slice(border[i], border[i + 1])
            yield words.row + i, term[at[own]], counts[own]


@dataclass
class Index:
    """The examples that have telling terms, as posting lists cut into blocks of examples."""

    terms: np.ndarray  # sorted hashes
    idf: np.ndarray
    example: np.ndarray  # posting lists, term after term
    weight: np.ndarray
    border: np.ndarray  # of term s and block b: border[s, b] to border[s, b + 1]
    block_max: np.ndarray  # of term s and block b: the highest weight
    toxic: np.ndarray
    ids: np.ndarray
    rate: float  # share of toxic among all examples
    rest_rate: float  # and among those without a telling term

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weight = (1 + np.log(counts)) * self.idf[terms]
        return weight / np.linalg.norm(weight)

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine above 0 (ties: lowest place first), and their cosines."""
        query = self.vector(terms, counts)
        reach = query @ self.block_max[terms]
        found, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for b in np.argsort(-reach, kind="stable"):
            if reach[b] <= 0 or len(found) == k and reach[b] < cosines[-1] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for s, q in zip(terms, query, strict=True):
                own = slice(self.border[s, b], self.border[s, b + 1])
                scores[self.example[own] - b * BLOCK] += q * self.weight[own]
            near = np.flatnonzero(scores)
            found, cosines = np.append(found, near + b * BLOCK), np.append(cosines, scores[near])
            best = np.lexsort((found, -np.round(cosines, 12)))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        votes = 1 / (1.1 - np.minimum(cosines, 1))
        prior = PRIOR_VOTES / 1.1
        return float((votes @ self.toxic[found] + prior * self.rate) / (votes.sum() + prior))


def _telling(toxic: int, other: int, all_toxic: int, all_other: int) -> bool:
    n, have = all_toxic + all_other, toxic + other
    if have < LEAST_EXAMPLES or toxic * all_other <= LEAST_RATIO * other * all_toxic:
        return False
    cells = ((toxic, all_toxic * have), (other, all_other * have),
             (all_toxic - toxic, all_toxic * (n - have)), (all_other - other, all_other * (n - have)))
    return 2 * sum(x * math.log(x * n / expected) for x, expected in cells if x) >= LEAST_G


def train(examples: DataFrame) -> Index:
    """An index of labelled examples: ``example_id``, ``text`` and ``toxic`` (0 or 1; other labels are left out).

    The terms are counted on the executors; the driver receives the telling ones and
    where they occur. Without toxic examples nothing is telling and all texts score alike."""
    examples = examples.where("toxic in (0, 1)").select("example_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, terms, counts in term_counts(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), batch.column(2).slice(i, 1), pa.array([terms.view(np.int64)], pa.list_(pa.int64())),
                     pa.array([counts.astype(np.int32)], pa.list_(pa.int32()))], ["example_id", "toxic", "terms", "counts"])

    vectors = examples.selectExpr("cast(example_id as bigint) example_id", "text", "cast(toxic as int) toxic").mapInArrow(
        counted, "example_id long, toxic int, terms array<long>, counts array<int>").persist()
    try:
        totals = {r["toxic"]: r["n"] for r in vectors.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
        all_toxic, all_other = totals.get(1, 0), totals.get(0, 0)
        # A telling term is more common among the toxic: the others need not reach the driver.
        common = (vectors.select("toxic", F.explode("terms").alias("term")).groupBy("term")
                  .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
                  .where((F.col("toxic") + F.col("other") >= LEAST_EXAMPLES)
                         & (F.col("toxic") * all_other > LEAST_RATIO * F.col("other") * all_toxic)).collect())
        telling = [r for r in common if _telling(r["toxic"], r["other"], all_toxic, all_other)]
        hashes = np.array([r["term"] for r in telling], dtype=np.int64).view(np.uint64)
        order = np.argsort(hashes)
        idf = np.array([math.log((1 + all_toxic + all_other) / (r["toxic"] + r["other"])) for r in telling])[order]
        wanted = F.array(*[F.lit(int(r["term"])) for r in telling]).cast("array<long>")
        rows = (vectors.withColumn("own", F.filter(F.arrays_zip("terms", "counts"), lambda x: F.array_contains(wanted, x["terms"])))
                .where(F.size("own") > 0).select("example_id", "toxic", "own").collect())
    finally:
        vectors.unpersist()
    return _index(hashes[order], idf, sorted(rows, key=lambda r: (r["example_id"] is None, r["example_id"], r["own"])), all_toxic, all_other)


def _index(terms: np.ndarray, idf: np.ndarray, rows: list, all_toxic: int, all_other: int) -> Index:
    n_blocks = -(-len(rows) // BLOCK)
    toxic = np.array([r["toxic"] for r in rows], dtype=float)
    index = Index(terms, idf, np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros((len(terms), n_blocks + 1), dtype=np.int64),
                  np.zeros((len(terms), n_blocks)), toxic, np.array([r["example_id"] or 0 for r in rows], dtype=np.int64),
                  all_toxic / max(1, all_toxic + all_other),
                  (all_toxic - toxic.sum()) / max(1, all_toxic + all_other - len(rows)))
    postings = []
    for i, r in enumerate(rows):
        own = np.searchsorted(terms, np.array([x["terms"] for x in r["own"]], dtype=np.int64).view(np.uint64))
        postings += [(s, i, w) for s, w in zip(own, index.vector(own, np.array([x["counts"] for x in r["own"]])), strict=True)]
    if postings:
        term, example, weight = map(np.array, zip(*sorted(postings), strict=True))
        index.example, index.weight = example, weight
        index.border = np.searchsorted(term * (n_blocks + 1) + example // BLOCK, np.arange(len(terms))[:, None] * (n_blocks + 1) + np.arange(n_blocks + 1))
        np.maximum.at(index.block_max, (term, example // BLOCK), weight)
    return index


def scorer(index: Index):
    """A column function from a text to ``struct<score, evidence>``."""

    @F.arrow_udf("struct<score: double, evidence: array<bigint>>")
    def score(texts: pa.Array) -> pa.Array:
        scores, evidence = np.full(len(texts), index.rest_rate), [[] for _ in range(len(texts))]
        for i, terms, counts in term_counts(texts, index.terms):
            if len(terms):
                found, cosines = index.nearest(terms, counts)
                scores[i], evidence[i] = index.vote(found, cosines), index.ids[found]
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return score


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and its evidence for every document, learned from two thirds of the labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out: Column = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
              .where(F.col("doc_id").isNotNull() & ~held_out))
    chosen = F.broadcast(sampling.about(labels, F.col("doc_id"), EXAMPLES))
    index = train(documents.join(chosen, "doc_id").withColumnRenamed("doc_id", "example_id"))
    return (documents.select("doc_id", held_out.alias("held_out"), scorer(index)("text").alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), "found.evidence"))
