"""Language identification by compression.

Each language is a zstandard raw-content dictionary: passages of labelled
documents. A text is cut into short blocks, every block is compressed once with
every dictionary, and the language whose dictionary gives the fewest bytes in
total wins. Where the runner-up needs almost as few bytes the answer is unsure,
and a filtering job drops the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Passages per language and their length in characters: the bound on what training collects.
PASSAGES = 1000
PASSAGE_CHARS = 300
#: Bytes compressed at a time. Long inputs would teach the compressor their own language.
BLOCK_BYTES = 2048
#: Bytes that the runner-up must need on top for odds of e to 1.
BYTES_PER_NAT = 2.0
#: Texts whose winner is less likely than this are rejected.
LEAST_SCORE = 0.5
#: So are texts where the runner-up needs less than this share of bytes on top: random letters and
#: mixed languages compress about equally badly with every dictionary, however long they are.
LEAST_MARGIN = 0.04
LEVEL = 6

#: A word said many times in a row compresses to nothing in any language: it counts once.
#: Matches begin with a word, so a long text without spaces is read once.
REPEATS = re.compile(r"(?<!\S)(\S+\s)\1+")


def _plain(text: str) -> str:
    return REPEATS.sub(r"\1", text.lower())


def train(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary per language from rows with ``text`` and ``lang``; null labels and letterless texts are left out.

    Every language gives passages of up to ``PASSAGES`` texts, those of lowest hash,
    taken at a place that also follows from the hash."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    highest = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                             for x in (lang, -(2**63) + min(2**64 - 1, int(PASSAGES / n * 2**64)))])
    hashed = usable.withColumn("h", F.xxhash64("text"))
    start = F.pmod(F.col("h"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1).cast("int") + 1
    rows = (hashed.where(F.col("h") <= F.try_element_at(highest, F.col("lang")))
            .select("lang", "h", F.substring(F.col("text"), start, F.lit(PASSAGE_CHARS)).alias("passage"))
            .distinct().collect())
    passages: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["h"], r["passage"])):
        passages.setdefault(r["lang"], []).append(_plain(r["passage"]))
    # The most common language comes first and so wins ties. zstandard needs eight bytes of content.
    return {lang: " ".join(passages[lang]).encode().ljust(8) for lang in sorted(passages, key=lambda x: (-sizes[x], x))}


def _sizes(texts: pd.Series, dictionaries: dict[str, bytes]) -> pd.DataFrame:
    """Compressed bytes of each text under each dictionary, without the fixed cost of a frame."""
    coders = {}
    for lang, content in dictionaries.items():
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=LEVEL)
        coders[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False)
    rows = []
    for text in texts:
        data = memoryview(_plain(text).encode("utf-8", "replace"))
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        rows.append([sum(len(coder.compress(b)) for b in blocks) for coder in coders.values()])
    return pd.DataFrame(rows, columns=list(coders), index=texts.index, dtype="float64")


def classifier(dictionaries: dict[str, bytes]):
    """A column function from a text to ``struct<lang, score, margin>``."""

    @F.pandas_udf("lang string, score double, margin double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import numpy as np

        langs = np.array(list(dictionaries), dtype=object)
        for texts in batches:
            out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "margin": 0.0}, index=texts.index)
            known = texts.notna()
            if known.any():
                sizes = _sizes(texts[known], dictionaries).to_numpy()
                odds = np.exp((sizes.min(axis=1, keepdims=True) - sizes) / BYTES_PER_NAT)
                out.loc[known, "lang"] = langs[sizes.argmin(axis=1)]
                out.loc[known, "score"] = 1.0 / odds.sum(axis=1)
                if len(langs) > 1:
                    best, second = np.partition(sizes, 1, axis=1)[:, :2].T
                    out.loc[known, "margin"] = (second - best) / best
                else:
                    out.loc[known, "margin"] = 1.0
            yield out

    return predict


def identify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``struct<lang, score, margin>`` of a text: the best language, how clearly it wins (0 to 1), and the
    share of bytes that the second best needs on top.

    Null and letterless texts, and all texts if there is no dictionary, are ``und``
    with score 0. Equal sizes go to the language with most training texts."""
    if not dictionaries:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("margin"))
    # Letterless texts become null before they reach Python.
    return classifier(dictionaries)(F.when(text.rlike(r"\p{L}"), text))


def keep_identified(documents: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The documents whose language is clear, all columns unchanged."""
    found = documents.select(F.struct("*").alias("document"), identify(F.col("text"), dictionaries).alias("found"))
    clear = (F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= LEAST_SCORE) & (F.col("found.margin") >= LEAST_MARGIN)
    return found.where(clear).select("document.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    dictionaries = train(documents.where(~held_out))
    found = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             identify(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
