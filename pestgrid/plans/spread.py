"""Reports on how rat findings spread and persist, over curated inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pestgrid.operators import spread as S
from pestgrid.operators.analytics import rat_flag
from pestgrid.operators.cleaning import filter_year_range
from pestgrid.plans.curate import curated_inspections
from pestgrid.plans.curated_sql import with_curated


def near_repeat_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often rat findings follow a recent one at another property within 1,000 feet and 60 days,
    per borough and year of 2009-2025: a sign of spreading infestation."""
    return S.near_repeats(filter_year_range(curated_inspections(spark, data_dir)).where(rat_flag()))


NEAR_REPEAT_FINDINGS_SQL = with_curated("""
, f AS (SELECT row_number() OVER () AS id, bbl, x_coord, y_coord, inspection_ts AS ts, borough, year FROM curated
        WHERE year BETWEEN 2009 AND 2025 AND contains(result, 'Rat') AND bbl IS NOT NULL
          AND NOT isnan(x_coord) AND NOT isnan(y_coord)),
near AS (SELECT DISTINCT f.id FROM f JOIN f g
         ON g.bbl <> f.bbl AND g.ts < f.ts AND g.ts >= f.ts - INTERVAL 60 DAY
        AND g.x_coord BETWEEN f.x_coord - 1000 AND f.x_coord + 1000
        AND sqrt((f.x_coord - g.x_coord) ** 2 + (f.y_coord - g.y_coord) ** 2) <= 1000)
SELECT borough, year, count(*) AS findings, count(near.id) AS near_repeats, count(near.id) / count(*) AS share
FROM f LEFT JOIN near USING (id) GROUP BY borough, year""")


def infestation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's rat findings in episodes, split where 180 days pass without one, with the
    first visit that found the property clear again."""
    return S.episodes(curated_inspections(spark, data_dir))


INFESTATION_EPISODES_SQL = with_curated("""
, f AS (SELECT bbl, inspection_ts AS ts FROM curated WHERE bbl IS NOT NULL AND contains(result, 'Rat')),
s AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 180 DAY, true) AS starts FROM f WINDOW w AS (PARTITION BY bbl ORDER BY ts)),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY bbl ORDER BY ts) AS episode FROM s),
e AS (SELECT bbl, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS findings FROM n GROUP BY bbl, episode),
x AS (SELECT *, lead(start_ts) OVER (PARTITION BY bbl ORDER BY start_ts) AS next_start FROM e),
c AS (SELECT bbl, inspection_ts AS ts FROM curated WHERE bbl IS NOT NULL AND result IS NOT NULL AND NOT contains(result, 'Rat'))
SELECT x.bbl, start_ts, end_ts, findings, min(c.ts) AS clear_ts
FROM x LEFT JOIN c ON c.bbl = x.bbl AND c.ts > end_ts AND (next_start IS NULL OR c.ts < next_start)
GROUP BY x.bbl, start_ts, end_ts, findings""")
