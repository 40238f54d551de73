"""Score texts with a causal attention model over subwords, beside a word-frequency baseline.

One pass over all training documents counts words and runs of three subwords. The
baseline looks up every word: the most common words travel to each task, only the
others of a document are joined with the full counts. The attention model weighs the
subword counts, of which the most frequent fill tables of fixed size; the few weights
themselves start from a fit on some texts and are then improved by every training text,
each task on its own share. Every text is scored whole.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.llm import attention, hashing, sampling
from pestgrid.session import fresh_dir

#: Words whose counts every task receives (16 bytes each).
COMMON_WORDS = 200_000
#: Subword pairs and triples whose counts every task receives (under 100 bytes each).
COMMON_PAIRS = 300_000
COMMON_TRIPLES = 1_000_000
#: Documents, about, that the attention weights are first fitted on, and characters taken of each.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARACTERS = 4_000
#: Weights that are averaged at a time.
PART = 4_096
#: Words whose subwords a process keeps (about 32 bytes each) before it starts anew.
KNOWN_WORDS = 1_000_000
#: Words and subwords that a task gathers before it sums up their counts.
GATHERED = 8_000_000
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the subword vocabulary expects text to be cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The subword vocabulary, and which of its ids begin with a space."""
    pairs = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    coder = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=pairs, special_tokens={})
    if coder.n_vocab + 2 > 1 << attention.ID_BITS:
        raise ValueError(f"the vocabulary has {coder.n_vocab} subwords, more than {attention.ID_BITS} bits can tell apart")
    spaced = np.zeros(coder.n_vocab, dtype=bool)
    spaced[[i for piece, i in pairs.items() if piece.startswith(b" ")]] = True
    return coder, spaced


class _Pieces:
    """Subword ids of words already met by this process, each from its hash."""

    def __init__(self) -> None:
        self.hash = np.zeros(0, dtype=np.uint64)  # ascending
        self.first, self.size = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint16)

    def learn(self, hashes: np.ndarray, ids: np.ndarray, first: np.ndarray) -> None:
        """Add words, ascending by hash, whose ids begin at ``first``."""
        at = np.searchsorted(self.hash, hashes)
        self.hash = np.insert(self.hash, at, hashes)
        self.first = np.insert(self.first, at, first + len(self.ids))
        self.size = np.insert(self.size, at, np.diff(first, append=len(ids)))
        self.ids = np.concatenate([self.ids, ids.astype(np.uint16)])

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the words are not there."""
        if not len(self.hash):
            return np.ones(len(hashes), dtype=bool)
        return self.hash[np.minimum(np.searchsorted(self.hash, hashes), len(self.hash) - 1)] != hashes


@functools.lru_cache(maxsize=1)
def _pieces(ranks: bytes) -> _Pieces:
    return _Pieces()


def _encode(distinct: list[bytes], ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of words end to end, and where those of each word begin."""
    coder, spaced = _encoding(ranks)
    pieces = coder.encode_to_numpy(b"".join(distinct).decode("utf-8", "replace")).astype(np.int64)
    first = np.flatnonzero(spaced[pieces])
    if len(first) != len(distinct):  # a space was merged with other white space beside it
        each = [coder.encode_to_numpy(w.decode("utf-8", "replace")).astype(np.int64) for w in distinct]
        pieces = np.concatenate(each)
        first = np.cumsum([0, *map(len, each)])[:-1]
    return pieces, first


def subwords(words: hashing.Words, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all texts end to end, and their number by text.

    A text is its words, A-Z as lower case, each after one space, and one id above all others
    for its end. A word is encoded when the process first meets it."""
    if max(len(_pieces(ranks).hash), len(_pieces(ranks).ids) // 8) > KNOWN_WORDS:  # some texts have very long words
        _pieces.cache_clear()
    known = _pieces(ranks)
    distinct, example, word = np.unique(words.hash, return_index=True, return_inverse=True)
    new = known.missing(distinct)
    if new.any():
        data, own = words.data.tobytes(), example[new]
        known.learn(distinct[new], *_encode([b" " + data[a:b].lower() for a, b in zip(words.start[own].tolist(), words.end[own].tolist())], ranks))
    at = np.searchsorted(known.hash, distinct)
    # The end of a text is one more word.
    pieces = np.append(known.ids, np.uint16(_encoding(ranks)[0].n_vocab))
    first, size = np.append(known.first[at], len(known.ids)), np.append(known.size[at], 1)
    word = np.insert(word, words.first[1:], len(distinct))
    size_of = size[word]
    upto = np.append(0, np.cumsum(size_of))
    ids = pieces[np.repeat(first[word] - upto[:-1], size_of) + np.arange(upto[-1])].astype(np.int64)
    return ids, np.diff(upto[words.first + np.arange(len(words.first))])


def count(texts: DataFrame, ranks: bytes) -> DataFrame:
    """``word`` and ``n`` (words, by hash) and ``subwords`` and ``n`` (runs of three subwords,
    by their packed ids) over the whole ``text`` column; the other key is null."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = _encoding(ranks)[0].n_vocab + 1
        gathered: dict[bool, list[np.ndarray]] = {True: [], False: []}

        def flush() -> Iterator[pa.RecordBatch]:
            for is_word, keys in gathered.items():
                if keys:
                    key = np.concatenate(keys)
                    keys.clear()
                    key.sort()  # in place: there are many
                    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
                    key, n = key[first], np.diff(first, append=len(key))
                    for i in range(0, len(key), 100_000):
                        part = pa.array(key[i:i + 100_000])
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), is_word)), part, pa.array(n[i:i + 100_000])], ["is_word", "key", "n"])

        for batch in batches:
            for words in hashing.split(batch.column(0), fold=True):
                ids, lengths = subwords(words, ranks)
                two, one = attention.context(ids, np.cumsum(lengths) - lengths, start)
                gathered[True].append(words.hash.view(np.int64))
                gathered[False].append((((two << attention.ID_BITS) | one) << attention.ID_BITS) | ids)
                if sum(map(len, gathered[False])) > GATHERED:
                    yield from flush()
        yield from flush()

    return texts.select("text").mapInArrow(tally, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent of ``key`` and ``n``: all above the lowest level that keeps them within ``limit``.

    Levels are a sixteenth of a doubling apart, so no task has to sort the keys."""
    level = F.floor(F.log2("n") * 16)
    kept, lowest = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        kept += row["count"]
        if kept > limit:
            break
        lowest = row["level"]
    if lowest is None:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    rows = counts.where(level >= lowest).select("key", "n").toArrow()
    order = np.argsort(rows.column("key").to_numpy())
    return rows.column("key").to_numpy()[order], rows.column("n").to_numpy()[order]


def fit(training: DataFrame, triples: DataFrame, texts: int, ranks: bytes) -> attention.Model:
    """The attention model: subword counts and weights from all training texts."""
    size = _encoding(ranks)[0].n_vocab + 1
    last = F.col("key").bitwiseAND((1 << attention.ID_BITS) - 1)
    pair = F.col("key").bitwiseAND((1 << 2 * attention.ID_BITS) - 1)
    single = triples.groupBy(last.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    by_id = np.zeros(size, dtype=np.int64)
    by_id[single.column("key").to_numpy()] = single.column("n").to_numpy()
    pairs = triples.groupBy(pair.alias("key")).agg(F.sum("n").alias("n"))
    counts = attention.Counts(by_id, texts, most_frequent(pairs, COMMON_PAIRS), most_frequent(triples, COMMON_TRIPLES))
    sample = sampling.about(training, F.col("text"), SAMPLE_DOCUMENTS).select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).toArrow()
    parts = [subwords(words, ranks) for words in hashing.split(sample.column(0), fold=True)]
    start = attention.train(counts, [text for ids, lengths in parts for text in np.split(ids, np.cumsum(lengths)[:-1])])
    return improve(start, training, ranks)


def improve(model: attention.Model, training: DataFrame, ranks: bytes) -> attention.Model:
    """The model after one pass over the whole of all training texts: every task improves the weights by its
    own texts, and the results are averaged by the number of windows behind them."""
    start = training.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, seen = {n: x.copy() for n, x in start.value.weights.items()}, 0
        for batch in batches:
            for words in hashing.split(batch.column(0), fold=True):
                seen += attention.refine(start.value.counts, w, *subwords(words, ranks))
        if seen:
            flat = np.concatenate([x.ravel() for x in w.values()])
            border = np.append(np.arange(0, len(flat), PART), len(flat)).astype(np.int32)
            number = len(border) - 1
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(number)), pa.array(np.full(number, seen)), pa.ListArray.from_arrays(pa.array(border), pa.array(flat))],
                                             ["part", "seen", "weights"])

    def average(rows: pa.Table) -> pa.Table:
        values = rows.column("weights").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        mean = np.average(values, axis=0, weights=rows.column("seen").to_numpy()).astype(np.float32)
        return pa.table({"part": rows.column("part")[:1], "weights": pa.array([mean], pa.list_(pa.float32()))})

    parts = (training.select("text").mapInArrow(learn, "part long, seen long, weights array<float>")
             .groupBy("part").applyInArrow(average, "part long, weights array<float>").toArrow().sort_by("part"))
    start.destroy()
    if not parts.num_rows:
        return model
    flat, at, weights = parts.column("weights").combine_chunks().flatten().to_numpy(), 0, {}
    for n, x in model.weights.items():
        weights[n] = flat[at:at + x.size].reshape(x.shape)
        at += x.size
    return attention.Model(model.counts, weights)


def score(documents: DataFrame, training: DataFrame, keys: list[str], ranks: bytes) -> DataFrame:
    """Per document its ``keys``, ``n_tokens`` (words and one end), ``n_known`` (those that occur
    in training), ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities.

    The baseline gives a token (c + 1) / (N + V + 1). Null counts as an empty text; repeated
    rows are scored each; without training documents nothing is known."""
    spark = documents.sparkSession
    filled = lambda rows: rows.withColumn("text", F.coalesce("text", F.lit("")))
    documents, training = filled(documents), filled(training)
    path = fresh_dir(spark, "language-model")
    count(training, ranks).write.partitionBy("is_word").parquet(f"{path}/counts")
    both = spark.read.schema("key long, n long, is_word boolean").parquet(f"{path}/counts")
    counts, triples = both.where("is_word").select("key", "n"), both.where("not is_word").select("key", "n")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    ends = training.count()
    n, v = total["n"] + ends, total["v"] + (ends > 0)
    common, common_n = most_frequent(counts, COMMON_WORDS)
    model = spark.sparkContext.broadcast(fit(training, triples, ends, ranks))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashing.split(batch.column(1), fold=True):
                rows = len(words.counts)
                word, row = words.hash.view(np.int64), words.rows()
                at = np.minimum(np.searchsorted(common, word), max(0, len(common) - 1))
                found = common[at] == word if len(common) else np.zeros(len(word), dtype=bool)
                logs = np.bincount(row[found], weights=np.log10(common_n[at[found]] + 1.0), minlength=rows) + np.log10(ends + 1.0)
                known = np.bincount(row[found], minlength=rows) + (ends > 0)
                border = np.searchsorted(row[~found], np.arange(rows + 1)).astype(np.int32)
                own = batch.slice(words.row, rows)
                scores = model.value.score(*subwords(words, ranks)) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(2), pa.array(words.counts + 1), pa.array(known), pa.array(logs), pa.array(scores),
                     pa.ListArray.from_arrays(pa.array(border), pa.array(word[~found]))],
                    ["key", "row", "n_tokens", "known", "logs", "score", "rare"])

    rows = documents.select(F.struct(*keys).alias("key"), "text", F.monotonically_increasing_id().alias("row"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, row long, n_tokens long, known long, logs double, score double, rare array<long>"
    rows.mapInArrow(measure, schema).write.parquet(f"{path}/measured")
    measured = spark.read.schema(schema).parquet(f"{path}/measured")
    # Without the common words no key of this join is frequent.
    rare = (measured.select("row", F.explode("rare").alias("key")).join(counts, "key")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return measured.join(rare, "row", "left").select(
        "key.*", "n_tokens", (F.col("known") + zero("rare_known")).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + zero("rare_logs") - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Model and baseline scores of every document, learned from six sevenths of them.

    ``tokenizer_dir`` holds the subword vocabulary, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        ranks = f.read()
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text")
    return score(documents, documents.where(~F.col("held_out")), ["doc_id", "held_out"], ranks)
