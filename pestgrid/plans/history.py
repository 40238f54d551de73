"""One up-to-date inspection history from every source: exports old and new, CSV files and the live feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pestgrid.operators.cleaning import add_calendar_parts, as_read_back, curate_frame, parse_times
from pestgrid.plans.curate import curated_frame_of
from pestgrid.plans.curated_sql import curated_cte, parsed_cte, typed_lines_cte
from pestgrid.schema import CURATED_NAMES, DEDUP_KEY, FEED_RECORD_COLUMNS, STORED_CURATED_SCHEMA
from pestgrid.session import fresh_dir
from pestgrid.sources.export_lines import typed_records
from pestgrid.sources.files import scan_parquet, sink_parquet_partitioned
from pestgrid.sources.tables import read_table

log = logging.getLogger("pestgrid.history")

HISTORY_SCHEMA = StructType([*STORED_CURATED_SCHEMA.fields, StructField("source", StringType())])
#: Columns that an upsert of the feed sets; a record's other columns stay.
FEED_SETS = [*FEED_RECORD_COLUMNS, "approved_ts"]


def replay(curated: dict[str, DataFrame], feed: DataFrame, feed_name: str = "inspection_feed") -> DataFrame:
    """Curated rows of several sources with the feed's changes applied: one row per ticket and inspection time.

    ``curated`` maps source names to curated rows. Of rows that share a key the lowest job id stays (nulls
    last), ties going to the source named first. The feed's upserts and deletes then apply in order of arrival
    and change id. A deleted record that is inserted again has only what the feed gives. ``source`` names what
    last set the row.

    Every upsert sets the same columns, so a key's state needs only its best curated row, its last change and
    whether there was a delete. These are plain aggregates, which resent changes don't alter. Curated rows are
    already dealt out by key, and so are the changes once each key has its last one: their union needs no
    further shuffle. Rows travel without the columns that stand beside them."""
    kept = [c for c in CURATED_NAMES if c not in ("year", "month")]
    beside = [*DEDUP_KEY, "job_id"]
    records = None
    for rank, (name, rows) in enumerate(curated.items()):
        best = F.struct(F.col("job_id").isNull(), F.col("job_id").alias("by"), F.lit(rank), F.lit(name).alias("source"), F.struct(*[c for c in kept if c not in beside]).alias("row"))
        own = rows.select(*DEDUP_KEY, best.alias("best"))
        records = own if records is None else records.unionByName(own)
    changes = (parse_times(feed).where(F.col("inspection_ts").isNotNull())
               .select(*DEDUP_KEY, F.struct("arrived_at", "change_id", "op", F.struct(*[c for c in FEED_SETS if c not in DEDUP_KEY]).alias("row")).alias("change"))
               .groupBy(*DEDUP_KEY).agg(F.max("change").alias("last"), (F.count_if(F.col("change.op") == "delete") > 0).alias("deleted")))
    state = (records.unionByName(changes, allowMissingColumns=True).groupBy(*DEDUP_KEY)
             .agg(F.min("best").alias("best"), F.max("last").alias("last"), F.coalesce(F.max("deleted"), F.lit(False)).alias("deleted")))
    current = state.where("last is null or last.op = 'upsert'")
    set_by_feed = F.col("last").isNotNull()

    def value(c: str) -> F.Column:
        if c in DEDUP_KEY:
            return F.col(c)
        before = F.when(~F.col("deleted"), F.col("best.by" if c in beside else f"best.row.{c}"))
        return (F.when(set_by_feed, F.col(f"last.row.{c}")).otherwise(before) if c in FEED_SETS else before).alias(c)

    rows = current.select(*map(value, kept), F.when(set_by_feed, feed_name).otherwise(F.col("best.source")).alias("source"))
    return as_read_back(add_calendar_parts(rows)).select(*CURATED_NAMES, "source")


def write_history(spark: SparkSession, curated: dict[str, DataFrame], feed: DataFrame, output: str) -> dict[str, int]:
    """Replace the dataset at ``output`` with the history, partitioned by year and borough, and return how
    many rows each source contributes. A rerun after a stopped run leaves the same dataset."""
    sink_parquet_partitioned(replay(curated, feed), output)
    report = {r["source"]: r["count"] for r in scan_parquet(spark, output, HISTORY_SCHEMA).groupBy("source").count().collect()}
    log.info("history rows by source: %s", report)
    return report


def inspection_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every inspection known from the current and older exports, the CSV export files and
    the live feed, written as one dataset and read back."""
    lines = curate_frame(typed_records(read_table(spark, data_dir, "raw_export_lines")), tie_break=[F.col("file_name"), F.col("line_no")])
    curated = {name: curated_frame_of(read_table(spark, data_dir, name)) for name in ("inspections", "legacy_inspections")}
    out = fresh_dir(spark, "master_history")
    write_history(spark, curated | {"raw_export_lines": as_read_back(lines)}, read_table(spark, data_dir, "inspection_feed"), out)
    return scan_parquet(spark, out, HISTORY_SCHEMA).select(*CURATED_NAMES, "source")


def _sql() -> str:
    of_feed = set(FEED_SETS)
    def value(c: str) -> str:
        if c in DEDUP_KEY:
            return f"coalesce(b.{c}, l.{c}) AS {c}"
        kept = f"CASE WHEN deletes = 0 OR deletes IS NULL THEN b.{c} END"
        return f"CASE WHEN l.change_id IS NOT NULL THEN l.{c} ELSE {kept} END AS {c}" if c in of_feed else f"{kept} AS {c}"
    columns = ", ".join(value(c) for c in CURATED_NAMES if c not in ("year", "month", "borough"))
    return "WITH " + ",\n".join([
        curated_cte("inspections", "cur"), curated_cte("legacy_inspections", "leg"), typed_lines_cte("typed"),
        curated_cte("typed", "csv", ", file_name, line_no"), parsed_cte("inspection_feed", "fd", fallback=False)]) + f""",
u AS (SELECT *, 1 AS rank, 'inspections' AS source FROM cur UNION ALL SELECT *, 2, 'legacy_inspections' FROM leg
      UNION ALL SELECT *, 3, 'raw_export_lines' FROM csv),
b AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY job_ticket_or_work_order_id, inspection_ts ORDER BY job_id NULLS LAST, rank) = 1),
o AS (SELECT DISTINCT * FROM fd WHERE inspection_ts IS NOT NULL),
l AS (SELECT *, count(*) FILTER (WHERE op = 'delete') OVER (PARTITION BY job_ticket_or_work_order_id, inspection_ts) AS deletes FROM o
      QUALIFY row_number() OVER (PARTITION BY job_ticket_or_work_order_id, inspection_ts ORDER BY arrived_at DESC, change_id DESC) = 1),
m AS (SELECT {columns}, nullif(CASE WHEN l.change_id IS NOT NULL THEN l.borough ELSE b.borough END, '') AS borough,
             CASE WHEN l.change_id IS NOT NULL THEN 'inspection_feed' ELSE b.source END AS source
      FROM b FULL JOIN l ON b.inspection_ts = l.inspection_ts AND b.job_ticket_or_work_order_id IS NOT DISTINCT FROM l.job_ticket_or_work_order_id
      WHERE l.op IS NULL OR l.op = 'upsert')
SELECT {", ".join(c for c in CURATED_NAMES if c not in ("year", "month"))},
       CAST(year(inspection_ts) AS INTEGER) AS year, CAST(month(inspection_ts) AS INTEGER) AS month, source FROM m"""


INSPECTION_MASTER_HISTORY_SQL = _sql()
