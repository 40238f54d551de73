"""The master history deals every row out by key once."""

from pestgrid.plans.curate import curated_frame_of
from pestgrid.plans.history import replay
from pestgrid.sources.tables import read_table


def test_curated_rows_are_shuffled_once(spark, sf0001):
    curated = {name: curated_frame_of(read_table(spark, sf0001, name)) for name in ("inspections", "legacy_inspections")}
    plan = replay(curated, read_table(spark, sf0001, "inspection_feed"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3  # two exports and the feed
