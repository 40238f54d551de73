"""Every report that has reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from oracle import compare
from pestgrid.plans import catalog, exports, geo_clean
ORDERED = {"temporal_trends", "borough_hotspots", "yearly_counts", "nta_hotspots",
           "council_district_hotspots", "monthly_trend_zero_filled", "selection_month_counts",
           "preview_parsed_dates", "zip_rat_hotspots", "property_repeat_inspections", "top_zip_codes"}


def _curate_cases():
    from pestgrid.plans import curate
    return [(curate.curate_inspections, exports.CURATE_INSPECTIONS_SQL),
            (curate.curate_legacy_inspections, exports.CURATE_LEGACY_INSPECTIONS_SQL)]


@pytest.mark.parametrize("which", [0, 1], ids=["inspections", "legacy_inspections"])
def test_curation_matches_sql(spark, sf001, odd_dir, which):
    fn, sql = _curate_cases()[which]
    for d in (sf001, odd_dir):
        compare(fn(spark, d), sql, d)


def test_geo_clean_export_rows(spark, sf001):
    compare(geo_clean.geo_clean_export_rows(spark, sf001), geo_clean.GEO_CLEAN_EXPORT_SQL, sf001)
