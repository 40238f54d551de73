"""Input that once broke a rule: line breaks after values, odd quoting, missing columns, no rows."""

from pyspark.sql import functions as F

from pestgrid.functions.columns import coerce_number
from pestgrid.functions.timeparse import parse_timestamp_12h, parse_timestamp_date_only
from pestgrid.plans.curate import curate
from pestgrid.plans.exports import verify_dataset
from pestgrid.schema import RAW_SCHEMA
from pestgrid.session import fresh_dir
from pestgrid.sources.export_lines import field_count


def test_a_final_line_break_makes_a_value_null(spark):
    row = spark.range(1).select(
        parse_timestamp_12h(F.lit("01/02/2020 03:04:05 AM\n")), parse_timestamp_date_only(F.lit("01/02/2020\n")),
        coerce_number(F.lit("1.5\n")), coerce_number(F.lit("7\n"), "int")).first()
    assert list(row) == [None] * 4


def test_field_counts_of_odd_quoting(spark):
    lines = {'a,"b,c",d': 3, 'a 5" b,c 6" d,e': 3, '"""a"",b",c': 2, '"",x': 2,
             '"' + "x," * 500_000 + '",y': 2, '"' + '""' * 10_000 + ',",y': 2}
    found = spark.createDataFrame([(line,) for line in lines], "line string").select("line", field_count("line").alias("n")).collect()
    assert {r.line: r.n for r in found} == lines


def test_missing_columns_and_empty_tables_still_curate(spark):
    blank = dict.fromkeys(RAW_SCHEMA.names)
    row = blank | {"job_ticket_or_work_order_id": "PT1", "job_id": "J1", "inspection_date": "01/02/2020 03:04:05 AM", "borough": "Bronx"}
    raw = spark.createDataFrame([tuple(row.values())], RAW_SCHEMA)
    path = fresh_dir(spark, "missing-column")
    assert curate(spark, raw.drop("nta"), path).rows == 1
    path = fresh_dir(spark, "no-rows")
    assert curate(spark, raw.limit(0), path).rows == 0
    assert verify_dataset(spark, path).where("section = 'rows' and value = '0'").count() == 1
