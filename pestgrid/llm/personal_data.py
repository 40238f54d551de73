"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Every kind has a pattern, a test of its matches (a checksum where the kind has one) and a score.
Words such as ``phone`` or ``IBAN`` close to a match raise its score. Matches of the kinds that
are distinct by form stay whatever their score; the others need one of ``ENOUGH``.

All of it is built-in column functions. The patterns are written so that long texts without a
match take time in proportion to their length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.llm import spans

#: Characters on each side of a match where words count, what they add, and the score from which a match is kept.
NEAR, BONUS, ENOUGH = 40, 0.3, 0.6

ALPHANUMERIC = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Tests of a match ``m``, as SQL conditions.
_DIGITS = "regexp_replace(m, '[^0-9]+', '')"
#: 12 to 19 digits that end in their Luhn check digit.
LUHN = spans.bound(_DIGITS, "d", "length(d) between 12 and 19 and luhn_check(d)")
#: Remainder 1 by 97, read from the fifth character on and then the first four, letters from A = 10.
_TURNED = spans.bound("replace(m, ' ', '')", "plain", "concat(substr(plain, 5), left(plain, 4))")
_ADD = spans.bound(f"instr('{ALPHANUMERIC}', c) - 1", "v", "(rest * if(v < 10, 10, 100) + v) % 97")
MOD_97 = f"aggregate(filter(split({_TURNED}, ''), c -> c != ''), 0, (rest, c) -> {_ADD}) = 1"
IP_PARTS = r"m rlike r'^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$'"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: pattern, test of a match, score without context, words that raise it, whether all stay."""

    pattern: str
    valid: str
    score: float
    words: str
    distinct: bool = True


# An address begins where a run of its characters does, or right after the match before.
_MAIL = "A-Za-z0-9._%+-"

KINDS = {
    "email": Kind(rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", 0.9, "e-?mail|contact|write"),
    "ip": Kind(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", IP_PARTS, 0.7, "ip|host|server|login"),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9]){11,}+", LUHN, 0.8, "card|credit|visa|payment"),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) between 9 and 15", 0.7, "phone|call|tel|mobile|fax"),
    "iban": Kind(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", MOD_97, 0.8, "iban|account|bank|transfer", False),
    "ssn": Kind(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "true", 0.4, "ssn|social|security|taxpayer", False),
    "local_phone": Kind(r"(?<![0-9+-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", "true", 0.4,
                        "phone|call|tel|mobile|fax", False),
}
DISTINCT = [name for name, kind in KINDS.items() if kind.distinct]


def _found(text: str, name: str) -> str:
    """SQL for the valid matches of one kind in a non-null text, with their scores."""
    kind = KINDS[name]
    words = spans.literal(rf"(?i)\b(?:{kind.words})\b")
    valid = f"filter({spans.located(text, kind.pattern, NEAR)}, s -> {spans.bound('s.match', 'm', kind.valid)})"
    scored = f"""transform({valid}, s -> named_struct('start', s.start, 'end', s.end, 'kind', {spans.literal(name)}, 'match', s.match,
        'score', {kind.score}D + if(concat_ws(' ', s.before, s.after) rlike {words}, {BONUS}D, 0D)))"""
    return scored if kind.distinct else f"filter({scored}, s -> s.score >= {ENOUGH}D)"


def scan(documents: DataFrame, text: str = "text", found: str = "personal_data") -> DataFrame:
    """``documents`` with a column ``found``: spans of ``start``, ``end`` (code points, end exclusive), ``kind``,
    ``match`` and ``score``, ordered by start and then kind.

    Spans of distinct kinds may overlap each other; a span of another kind is left out where it overlaps
    one of those. Null and empty texts have none; a column that is already named ``found`` is replaced."""
    all_of = lambda distinct: f"concat({', '.join(_found('whole', n) for n, kind in KINDS.items() if kind.distinct == distinct)})"
    return documents.withColumn(found, F.expr(spans.bound(f"coalesce(`{text}`, '')", "whole", spans.merged(all_of(True), all_of(False), list(KINDS)))))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the distinct kinds, and all spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = scan(documents).select("doc_id", "personal_data")
    of = lambda *kinds: f"filter(personal_data, s -> s.kind in ({', '.join(map(spans.literal, kinds))}))"
    return found.selectExpr("doc_id", *[f"cast(size({of(kind)}) as long) as n_{kind}" for kind in DISTINCT],
                            f"sha2({spans.listed(of(*DISTINCT))}, 256) as base_sha256", f"{spans.listed('personal_data')} as spans")
