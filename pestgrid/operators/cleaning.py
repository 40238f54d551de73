"""Cleaning operators: parse times by the whole-input format rule, deduplicate, filter.

Every operator is a pure ``DataFrame -> DataFrame`` transform except
:func:`choose_date_format`, which runs one aggregate over the input to pick the
date layout before the rest of the plan is fixed. Fixing the layout as a literal
keeps curated plans identical wherever they are reused, so Spark shares their
scans and shuffles. :func:`date_only_rule` states the same rule as a scalar
subquery for single-use plans that must stay lazy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pestgrid.functions.columns import coerce_number, usable_coordinates
from pestgrid.functions.timeparse import (
    FORMAT_12H,
    FORMAT_DATE_ONLY,
    parse_timestamp,
    parse_timestamp_12h,
    utc_month,
    utc_year,
)
from pestgrid.schema import CURATED_NAMES, DEDUP_KEY

# Share of unparsed inspection times above which the date-only layout is used.
FALLBACK_THRESHOLD = 0.8


def unparsed_counts(df: DataFrame, text_col: str = "inspection_date") -> tuple[int, int]:
    """``(unparsed, rows)``: rows whose text fails the 12-hour layout, and all rows.

    One pass, two scalars back to the driver.
    """
    row = df.agg(
        F.count_if(parse_timestamp_12h(F.col(text_col)).isNull()).alias("unparsed"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    return int(row["unparsed"] or 0), int(row["rows"] or 0)


def null_fraction(df: DataFrame, text_col: str = "inspection_date") -> float | None:
    """Share of all rows whose time text fails the 12-hour layout; None for no rows."""
    unparsed, rows = unparsed_counts(df, text_col)
    return unparsed / rows if rows else None


def choose_date_format(
    df: DataFrame, text_col: str = "inspection_date", threshold: float = FALLBACK_THRESHOLD
) -> str:
    """Pick one layout for the whole input: date-only when strictly more than
    ``threshold`` of all rows fail the 12-hour layout, else 12-hour. Empty input
    keeps the 12-hour layout (and so yields no rows downstream)."""
    fraction = null_fraction(df, text_col)
    if fraction is not None and fraction > threshold:
        return FORMAT_DATE_ONLY
    return FORMAT_12H


def date_only_rule(df: DataFrame, text_col: str = "inspection_date",
                   threshold: float = FALLBACK_THRESHOLD) -> Column:
    """The whole-input layout rule as a lazy boolean: strictly more than
    ``threshold`` of all rows fail the 12-hour layout (false for no rows).

    A scalar subquery, evaluated once when the plan runs, so a DataFrame built
    with it stays lazy."""
    share = F.try_divide(F.count_if(parse_timestamp_12h(F.col(text_col)).isNull()), F.count(F.lit(1)))
    return df.agg(F.coalesce(share > threshold, F.lit(False))).scalar()


def parse_times_by_rule(df: DataFrame, threshold: float = FALLBACK_THRESHOLD) -> DataFrame:
    """Add ``inspection_ts``, ``approved_ts`` and ``format`` with the layout the
    whole-input rule picks, without running a job now."""
    date_only = date_only_rule(df, "inspection_date", threshold)

    def ts(c: str) -> Column:
        return F.when(date_only, parse_timestamp(F.col(c), FORMAT_DATE_ONLY)) \
            .otherwise(parse_timestamp(F.col(c), FORMAT_12H))

    return df.withColumns({
        "inspection_ts": ts("inspection_date"), "approved_ts": ts("approved_date"),
        "format": F.when(date_only, F.lit(FORMAT_DATE_ONLY)).otherwise(F.lit(FORMAT_12H)),
    })


def parse_times(df: DataFrame, fmt: str = FORMAT_12H) -> DataFrame:
    """Add ``inspection_ts`` and ``approved_ts`` parsed with one layout."""
    return df.withColumns({
        "inspection_ts": parse_timestamp(F.col("inspection_date"), fmt),
        "approved_ts": parse_timestamp(F.col("approved_date"), fmt),
    })


def parse_timestamps_adaptive(
    df: DataFrame, threshold: float = FALLBACK_THRESHOLD
) -> tuple[DataFrame, str]:
    """Parse both time columns with the layout the whole-input rule picks."""
    fmt = choose_date_format(df, "inspection_date", threshold)
    return parse_times(df, fmt), fmt


def add_calendar_parts(df: DataFrame, ts_col: str = "inspection_ts") -> DataFrame:
    """Add ``year`` and ``month`` of the timestamp, read in UTC."""
    return df.withColumns({
        "year": utc_year(F.col(ts_col)).cast("int"),
        "month": utc_month(F.col(ts_col)).cast("int"),
    })


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str] = DEDUP_KEY,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep one row per key (nulls in a key compare equal): the first by ``order_by``.

    The default order is ``job_id`` ascending (byte order, nulls last), so the
    survivor is repeatable. Planned as one shuffle on the key; Spark adds a
    partial per-key limit before the exchange, so copies sharing a partition
    are dropped map-side.
    """
    order = list(order_by) if order_by is not None else [F.col("job_id").asc_nulls_last()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is not null."""
    return df.where(F.col(col).isNotNull())


def filter_has_coordinates(df: DataFrame) -> DataFrame:
    """Rows with both coordinates non-null; zero and NaN pass."""
    return df.where("latitude IS NOT NULL AND longitude IS NOT NULL")


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows with no null and no NaN in any listed column."""
    return df.na.drop(how="any", subset=list(subset))


def filter_usable_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose coordinates are present, not NaN and not zero."""
    return df.where(usable_coordinates(lat, lon))


def filter_geo_valid(
    df: DataFrame,
    date_col: str = "INSPECTION_DATE",
    borough_col: str = "BOROUGH",
    result_col: str = "RESULT",
    lat_col: str = "LATITUDE",
    lon_col: str = "LONGITUDE",
) -> DataFrame:
    """Rows with date text, borough, result and both coordinates, each coordinate
    non-zero. Coordinates may be text; they are compared as doubles, so junk
    counts as missing and ``'0.5'`` is not zero."""
    lat = coerce_number(F.col(lat_col).cast("string"), "double")
    lon = coerce_number(F.col(lon_col).cast("string"), "double")
    return df.where(
        F.col(date_col).isNotNull()
        & F.col(borough_col).isNotNull()
        & F.col(result_col).isNotNull()
        & lat.isNotNull() & lon.isNotNull()
        & (lat != 0) & (lon != 0)
    )


def filter_year_range(df: DataFrame, lo: int = 2009, hi: int = 2025, col: str = "year") -> DataFrame:
    """Rows with ``lo <= year <= hi``; on a dataset partitioned by year this prunes directories."""
    return df.where(F.col(col).between(lo, hi))


def filter_through_current_year(
    df: DataFrame, lo: int = 2009, as_of: int | None = None, col: str = "year"
) -> DataFrame:
    """Rows from ``lo`` up to ``as_of`` (default: the current calendar year)."""
    upper = F.lit(as_of) if as_of is not None else F.year(F.current_date())
    return df.where((F.col(col) >= lo) & (F.col(col) <= upper))


def filter_year(df: DataFrame, year: int, col: str = "year") -> DataFrame:
    """Rows of one year."""
    return df.where(F.col(col) == year)


def as_read_back(df: DataFrame) -> DataFrame:
    """Rows as a dataset partitioned by borough reads back: an empty borough is null."""
    return df.withColumn("borough", F.when(F.col("borough") != "", F.col("borough")))


def curate_frame(
    raw: DataFrame,
    fmt: str | None = None,
    tie_break: Sequence[Column] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Raw export records to curated rows.

    Parse both times with one layout for the whole input (picked by
    :func:`choose_date_format`, one aggregate, unless ``fmt`` is given), drop
    rows with no inspection time, keep the lowest ``job_id`` per (ticket,
    inspection time) and add year and month. ``tie_break`` orders rows that
    share a ``job_id``; ``keep`` names extra columns carried to the output.
    """
    if fmt is None:
        fmt = choose_date_format(raw)
    parsed = parse_times(raw, fmt).where(F.col("inspection_ts").isNotNull())
    order = [F.col("job_id").asc_nulls_last(), *tie_break]
    survivors = dedup_by_key(parsed, DEDUP_KEY, order)
    return add_calendar_parts(survivors).select(*CURATED_NAMES, *keep)
