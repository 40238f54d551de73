"""Raw CSV export files held as lines: ``(file_name, line_no, line)``.

Line 1 of each file is its header. Fields follow CSV rules: comma-separated, a
double-quoted field may hold commas, a doubled quote is one quote, and an empty
field is null. Splitting uses Spark's own CSV parser on the line column
(``from_csv``), so it runs on the executors next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestgrid.functions.columns import coerce_number, is_number
from pestgrid.schema import CSV_NAMES, EXPORT_COLUMNS, header_check_column

_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}
# A quoted field, once doubled quotes are gone; a quote inside an unquoted field is plain text.
_QUOTED = r'(?<![^,])"[^"]*"'


def parse_line(line: Column | str, width: int = len(EXPORT_COLUMNS)) -> Column:
    """The first ``width`` fields of a CSV line as a struct ``f0, f1 ..`` of text (null for empty fields)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, ", ".join(f"f{i} string" for i in range(width)), _CSV_OPTIONS)


def with_fields(df: DataFrame, line: str = "line", width: int = len(EXPORT_COLUMNS)) -> DataFrame:
    """Add the first ``width`` fields of each line as columns ``f0, f1 ..``.

    The parse runs inside a generator (``inline``), which the optimizer does not
    see through: predicates on the fields stay above it instead of being pushed
    down with the parse copied into each of them, so every line is parsed once."""
    return df.select("*", F.inline(F.array(parse_line(line, width))))


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once per row behind a generator.

    Later predicates then read plain columns instead of having the column
    expressions copied into them, which keeps generated code small."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def field_count(line: Column | str) -> Column:
    """Number of fields of a CSV line: separators outside quotes, plus one."""
    c = F.col(line) if isinstance(line, str) else line
    bare = F.regexp_replace(F.replace(c, F.lit('""'), F.lit("")), _QUOTED, "")
    return (F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1).cast("int")


def header_lines(lines: DataFrame) -> DataFrame:
    """``file_name, header``: line 1 of every file."""
    return lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))


def record_lines(lines: DataFrame) -> DataFrame:
    """Every line but line 1 of its file; a repeated header mid-file is a record.
    Lines without a number are all records."""
    return lines.where(~F.col("line_no").eqNullSafe(1))


def bind_positional() -> list[Column]:
    """The 25 layout columns from field columns ``f0 ..`` by position, typed; a
    field that is not a valid number for its int or double column is null
    (``NaN`` text is NaN)."""
    out = []
    for i, (_, name, dtype) in enumerate(EXPORT_COLUMNS):
        raw = F.col(f"f{i}")
        kind = dtype.simpleString()
        out.append((coerce_number(raw, kind) if kind in ("int", "double") else raw).alias(name))
    return out


def typed_records(lines: DataFrame) -> DataFrame:
    """Record lines bound by position to the typed 25-column layout, whatever the header says."""
    recs = with_fields(record_lines(lines).select("file_name", "line_no", "line"))
    return recs.select("file_name", "line_no", *bind_positional())


def header_check(lines: DataFrame) -> DataFrame:
    """Per file, the header compared with the expected names:
    ``file_name, position, expected, found, status``."""
    return (header_lines(lines)
            .select("file_name", F.explode(header_check_column(F.col("header"))).alias("c"))
            .select("file_name", "c.position", "c.expected", "c.found", "c.status"))


def _bad_number() -> Column:
    conds = []
    for i, (_, _, dtype) in enumerate(EXPORT_COLUMNS):
        kind = dtype.simpleString()
        if kind in ("int", "double"):
            v = F.col(f"f{i}")
            conds.append(v.isNotNull() & (v != "") & ~F.coalesce(is_number(v, kind), F.lit(False)))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Record lines that do not fit the layout, with the first reason that applies:
    ``header`` (equals its file's line 1), ``short`` / ``long`` (fewer or more
    fields than that header) or ``bad_number`` (junk in a numeric column).

    Each record meets its file's header through an equi-join on ``file_name``;
    the header side has one row per file."""
    recs = with_fields(record_lines(lines).withColumn("_n", field_count("line")))
    heads = header_lines(lines).withColumn("_hn", field_count("header"))
    joined = recs.join(heads, "file_name", "left")
    n = F.col("_n")
    reason = (F.when(F.col("line") == F.col("header"), F.lit("header"))
              .when(n < F.col("_hn"), F.lit("short"))
              .when(n > F.col("_hn"), F.lit("long"))
              .when(_bad_number(), F.lit("bad_number")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def bind_by_header(lines: DataFrame, names: list[str] = CSV_NAMES) -> DataFrame:
    """Record lines as text columns bound by their file's header names (compared
    ignoring case and outer spaces); a name missing from a header gives null.

    Output columns are ``names`` plus ``file_name`` and ``line_no``. One aggregate
    over the headers finds the widest, so a named column counts at any position."""
    width = header_lines(lines).agg(F.max(field_count("header"))).first()[0] or 1
    heads = with_fields(header_lines(lines), "header", width).select(
        "file_name", F.array(*[F.lower(F.trim(f"f{i}")) for i in range(width)]).alias("_names"))
    recs = (with_fields(record_lines(lines), width=width).join(heads, "file_name", "left")
            .select("file_name", "line_no", "_names",
                    F.array(*[F.col(f"f{i}") for i in range(width)]).alias("_f")))
    cols = []
    for name in names:
        idx = F.array_position(F.col("_names"), name.strip().lower()).cast("int")
        cols.append(F.when(idx > 0, F.try_element_at(F.col("_f"), idx)).alias(name))
    return evaluate_once(recs.select("file_name", "line_no", *cols))
