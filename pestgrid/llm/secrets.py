"""Secret scan: credentials by fixed patterns, and random-looking tokens by character models.

Three pattern kinds are found first: ``assign`` (a password-like name with a
value), ``access`` (access key ids) and ``hex`` (long lower-case hex strings).
Two character Markov models, one of random strings and one of ordinary
identifiers, then judge every other long token: where the mean log-likelihood
ratio per character says "random", the token becomes a span of kind ``random``.

Everything is built-in SQL functions: the two models are one table of log ratios per
character pair that is looked up by index.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.llm import sampling, spans

#: kind -> (pattern, group whose length counts, least length of that group)
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    # Runs are maximal, so asking for the least length in the pattern finds the same runs faster.
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = [*PATTERNS, "random"]

#: Tokens that the character models judge.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Mean log ratio per character pair from which a token counts as random.
RANDOM_FROM = 0.7
#: About this many documents (those of lowest text hash) give the strings that train the models.
TRAINING_DOCUMENTS = 10_000

SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"


def pattern_spans(text: str, kind: str) -> str:
    """SQL for the spans (``start``, ``end`` exclusive, ``kind``, ``match``) of one pattern kind in a non-null text.

    Matches whose counted group is too short are dropped after matching, so they
    still use up the text they cover."""
    kept = f"filter({spans.located(text, PATTERNS[kind][0])}, s -> {spans.bound('s.match', 'm', _long_enough(kind))})"
    return _as(kind, kept)


def _as(kind: str, found: str) -> str:
    return f"transform({found}, s -> named_struct('start', s.start, 'end', s.end, 'kind', '{kind}', 'match', s.match))"


def _long_enough(kind: str) -> str:
    pattern, group, least = PATTERNS[kind]
    return f"length(regexp_extract(m, {spans.literal(pattern)}, {group})) >= {least}"


def _codes(token: str) -> str:
    """SQL for the 1-based places of a token's characters in ``SYMBOLS``; 0 for any other character."""
    return f"transform(filter(split({token}, ''), c -> c != ''), c -> instr('{SYMBOLS}', c))"


def train(samples: DataFrame) -> list[float]:
    """Log ratios log P(next | this, random) - log P(next | this, identifier) per character pair.

    ``samples`` has ``token`` and ``is_random``. Only the pair counts, at most two per
    pair of symbols, reach the driver. Without samples of a class its model is uniform."""
    n = len(SYMBOLS)
    pairs = (samples.where(F.length("token") > 1).select("is_random", F.expr(_codes("token")).alias("codes"))
             .select("is_random", F.explode(F.expr("transform(sequence(1, size(codes) - 1), i -> "
                                                   f"if(codes[i - 1] > 0 and codes[i] > 0, (codes[i - 1] - 1) * {n} + codes[i] - 1, -1))"))
                     .alias("pair"))
             .where("pair >= 0").groupBy("is_random", "pair").agg(F.count("*").alias("n")))
    counts = {True: [0.0] * (n * n), False: [0.0] * (n * n)}
    for r in pairs.collect():
        if r.is_random is not None:
            counts[r.is_random][r.pair] = float(r.n)

    def log_probability(own: list[float], spread: float) -> list[float]:
        """Pair probabilities, falling back to how common the next character is where a pair is rare."""
        total = sum(own)
        common = [(sum(own[b::n]) + spread) / (total + spread * n) for b in range(n)]
        return [math.log((own[a * n + b] + 5 * common[b]) / (sum(own[a * n:(a + 1) * n]) + 5)) for a in range(n) for b in range(n)]

    # Random strings come in many alphabets: half of their model is uniform.
    seen = log_probability(counts[True], 1.0)
    random_rows = [math.log(0.5 * math.exp(x) + 0.5 / n) for x in seen]
    return [r - i for r, i in zip(random_rows, log_probability(counts[False], 0.5), strict=True)]


def randomness(token: str, log_ratios: list[float]) -> str:
    """SQL for the mean log ratio per character pair of a token of ``SYMBOLS``; 0 for a single character."""
    table = f"array({', '.join(f'{x!r}D' for x in log_ratios)})"
    summed = f"""aggregate({_codes(token)}, named_struct('last', 0, 'total', 0D), (state, c) -> named_struct('last', c, 'total',
        state.total + if(state.last > 0 and c > 0, get({table}, (state.last - 1) * {len(SYMBOLS)} + c - 1), 0D)), state -> state.total)"""
    return f"{summed} / greatest(length({token}) - 1, 1)"


def _is_random(log_ratios: list[float]) -> str:
    return f"{randomness('m', log_ratios)} >= {RANDOM_FROM}D"


def scan(documents: DataFrame, log_ratios: list[float]) -> DataFrame:
    """``documents`` with ``pattern_spans`` and ``secret_spans`` (those and the random tokens), by start and then kind.

    Pattern spans always stay; a random-looking token is added where it overlaps none of them. Null has none.
    Columns that already have these names are replaced."""
    base = f"concat({', '.join(pattern_spans('whole', kind) for kind in PATTERNS)})"
    random = _as("random", f"filter({spans.located('whole', CANDIDATE)}, s -> {spans.bound('s.match', 'm', _is_random(log_ratios))})")
    found = spans.bound("coalesce(text, '')", "whole", spans.merged(base, random, KINDS))
    return (documents.withColumn("secret_spans", F.expr(found))
            .withColumn("pattern_spans", F.expr("filter(secret_spans, s -> s.kind != 'random')")))


def labelled_samples(documents: DataFrame) -> DataFrame:
    """Training strings from a bounded share of the documents: values that the patterns
    find are random strings, the words of eight and more letters around them identifiers."""
    chosen = (sampling.about(documents, F.col("text"), TRAINING_DOCUMENTS)
              .select(F.coalesce(F.col("text"), F.lit("")).alias("text")))
    value = r"r'(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++$'"
    values = F.expr(f"transform(concat({', '.join(pattern_spans('text', k) for k in PATTERNS)}), s -> regexp_extract(s.match, {value}, 0))")
    ordinary = F.regexp_extract_all("text", F.lit(r"\b[A-Za-z_-]{8,}\b"), F.lit(0))
    both = F.concat(F.transform(values, lambda t: F.struct(t.alias("token"), F.lit(True).alias("is_random"))),
                    F.transform(ordinary, lambda t: F.struct(t.alias("token"), F.lit(False).alias("is_random"))))
    return chosen.select(F.inline(both))


def redact(documents: DataFrame, log_ratios: list[float]) -> DataFrame:
    """The documents with each secret replaced by ``[SECRET]``; other texts and all other columns unchanged.

    Kinds are replaced one after the other, so a hex value inside an assignment goes with it."""
    text = "text"
    for pattern, chosen in [*[(PATTERNS[kind][0], _long_enough(kind)) for kind in PATTERNS], (CANDIDATE, _is_random(log_ratios))]:
        text = spans.bound(text, "whole", spans.replaced("whole", pattern, "m", chosen, "[SECRET]"))
    return documents.withColumn("text", F.expr(text))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, all spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = scan(documents, train(labelled_samples(documents)))
    count = lambda kind: f"cast(size(filter(pattern_spans, s -> s.kind = '{kind}')) as long) as n_{kind}"
    return found.selectExpr("doc_id", *map(count, PATTERNS), f"sha2({spans.listed('pattern_spans')}, 256) as base_sha256",
                            f"{spans.listed('secret_spans')} as spans")
