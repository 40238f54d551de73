"""Reference SQL (DuckDB dialect) for curated inspection rows.

``curated_cte(table)`` states the curation rule declaratively: strict 12-hour
parse, the whole-input fallback to date-only text, drop unparsed rows, lowest
``job_id`` per (ticket, time), year and month, empty borough read back as null.
Report tests put it in front of their own SQL to check the Spark jobs.
"""

from __future__ import annotations

# Strict layout checks, then the parse. Positions in 'MM/dd/yyyy hh:mm:ss AM':
# hour 12-13, minute 15-16, second 18-19.
_TS12 = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]')"
    " AND substr({c}, 12, 2) BETWEEN '01' AND '12' AND substr({c}, 15, 2) < '60'"
    " AND substr({c}, 18, 2) < '60'"
    " THEN try_strptime(upper({c}), '%m/%d/%Y %I:%M:%S %p') END"
)
_TSD = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')"
    " THEN try_strptime({c}, '%m/%d/%Y') END"
)


def ts12(col: str) -> str:
    """SQL expression: strict 12-hour parse of a text column."""
    return _TS12.format(c=col)


def tsd(col: str) -> str:
    """SQL expression: strict date-only parse of a text column."""
    return _TSD.format(c=col)


RAW_COLS = (
    "inspection_type, job_ticket_or_work_order_id, job_id, job_progress, bbl, boro_code, block, lot, "
    "house_number, street_name, zip_code, x_coord, y_coord, latitude, longitude, borough, "
    "inspection_date, result, approved_date, location, community_board, council_district, "
    "census_tract, bin, nta"
)


def parsed_cte(table: str, name: str = "parsed", fallback: bool = True) -> str:
    """CTEs ending in ``name``: every row of ``table`` with inspection_ts and
    approved_ts under the whole-input layout rule (or 12-hour only)."""
    if not fallback:
        return (
            f"{name} AS (SELECT *, {ts12('inspection_date')} AS inspection_ts, "
            f"{ts12('approved_date')} AS approved_ts FROM {table})"
        )
    return f"""
{name}_p AS (
  SELECT *, {ts12('inspection_date')} AS _i12, {ts12('approved_date')} AS _a12,
         {tsd('inspection_date')} AS _id, {tsd('approved_date')} AS _ad
  FROM {table}),
{name}_fb AS (
  SELECT coalesce(count(*) FILTER (WHERE _i12 IS NULL)::DOUBLE / nullif(count(*), 0) > 0.8, false) AS fb
  FROM {name}_p),
{name} AS (
  SELECT * EXCLUDE (_i12, _a12, _id, _ad, fb),
         CASE WHEN fb THEN _id ELSE _i12 END AS inspection_ts,
         CASE WHEN fb THEN _ad ELSE _a12 END AS approved_ts,
         CASE WHEN fb THEN 'date-only' ELSE '12-hour' END AS format
  FROM {name}_p, {name}_fb)"""


def curated_cte(table: str = "inspections", name: str = "curated", order_extra: str = "") -> str:
    """CTEs ending in ``name``: curated rows of ``table`` as they read back."""
    return parsed_cte(table, f"{name}_parsed") + f""",
{name}_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY job_ticket_or_work_order_id, inspection_ts
      ORDER BY job_id NULLS LAST{order_extra}) AS _rn
  FROM {name}_parsed WHERE inspection_ts IS NOT NULL),
{name} AS (
  SELECT inspection_type, job_ticket_or_work_order_id, job_id, job_progress, bbl, boro_code,
         block, lot, house_number, street_name, zip_code, x_coord, y_coord, latitude, longitude,
         CASE WHEN borough = '' THEN NULL ELSE borough END AS borough,
         inspection_date, result, approved_date, location, community_board, council_district,
         census_tract, bin, nta, inspection_ts, approved_ts,
         CAST(year(inspection_ts) AS INTEGER) AS year, CAST(month(inspection_ts) AS INTEGER) AS month
  FROM {name}_ranked WHERE _rn = 1)"""


def with_curated(body: str, table: str = "inspections") -> str:
    """A full query: the curated CTE followed by ``body``, which reads ``curated``."""
    return "WITH " + curated_cte(table) + "\n" + body


CURATED_COLUMNS_SQL = (
    RAW_COLS + ", inspection_ts, approved_ts, year, month"
)


# Export lines split by CSV rules in SQL: a comma is prefixed so every field starts
# with one; quoted fields lose their quotes and doubled quotes; empty fields are null.
_LINE_FIELDS = (
    "list_transform(regexp_extract_all(',' || {c}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda f: nullif(CASE WHEN f[1] = '\"' THEN replace(f[2:-2], '\"\"', '\"') ELSE f END, ''))"
)
INT_SQL = "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"
DOUBLE_SQL = ("CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
              "OR {v} = 'NaN' THEN TRY_CAST({v} AS DOUBLE) END")


def line_fields(col: str = "line") -> str:
    """SQL expression: the fields of a CSV line as a list of text."""
    return _LINE_FIELDS.format(c=col)


def typed_lines_cte(name: str = "typed") -> str:
    """CTEs ending in ``name``: record lines of ``raw_export_lines`` bound by
    position to the typed 25-column layout, with ``file_name`` and ``line_no``."""
    from pestgrid.schema import EXPORT_COLUMNS
    cols = []
    for i, (_, n, t) in enumerate(EXPORT_COLUMNS):
        v = f"_f[{i + 1}]"
        kind = t.simpleString()
        cols.append((INT_SQL.format(v=v) if kind == "int" else DOUBLE_SQL.format(v=v) if kind == "double"
                     else v) + f" AS {n}")
    return (f"{name}_l AS (SELECT file_name, line_no, {line_fields()} AS _f FROM raw_export_lines "
            f"WHERE line_no <> 1),\n{name} AS (SELECT file_name, line_no, {', '.join(cols)} FROM {name}_l)")


def geo_records_cte(name: str = "geo") -> str:
    """CTEs ending in ``name``: geo-valid export records bound by header names, with
    ``INSPECTION_DATE`` parsed (12-hour) and ``Year``; no year filter."""
    from pestgrid.schema import CSV_NAMES
    binds = ", ".join(
        f"_f[list_position(_names, '{c.strip().lower()}')] AS \"{c}\"" for c in CSV_NAMES)
    lat = DOUBLE_SQL.format(v='"LATITUDE"')
    lon = DOUBLE_SQL.format(v='"LONGITUDE"')
    rest = ", ".join(f'"{c}"' for c in CSV_NAMES if c != "INSPECTION_DATE")
    return f"""{name}_h AS (
  SELECT file_name, list_transform(string_split(line, ','), lambda x: lower(trim(x))) AS _names
  FROM raw_export_lines WHERE line_no = 1),
{name}_b AS (
  SELECT r.file_name, r.line_no, {binds}
  FROM (SELECT file_name, line_no, {line_fields()} AS _f FROM raw_export_lines WHERE line_no <> 1) r
  LEFT JOIN {name}_h h USING (file_name)),
{name} AS (
  SELECT {rest}, {ts12('"INSPECTION_DATE"')} AS "INSPECTION_DATE",
         CAST(year({ts12('"INSPECTION_DATE"')}) AS INTEGER) AS "Year",
         {lat} AS _lat, {lon} AS _lon
  FROM {name}_b
  WHERE "INSPECTION_DATE" IS NOT NULL AND "BOROUGH" IS NOT NULL AND "RESULT" IS NOT NULL
    AND ({lat}) IS NOT NULL AND ({lon}) IS NOT NULL AND ({lat}) <> 0 AND ({lon}) <> 0)"""
