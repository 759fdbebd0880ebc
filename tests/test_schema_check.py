"""Tests for validating source files against their declared schema."""

import math
from pathlib import Path

from farehouse.quality import queries
from farehouse.quality.schema import check_schemas
from tests.building import GREEN_JANUARY, YELLOW_FEBRUARY, YELLOW_JANUARY, make_trip
from tests.comparing import collect_sorted_rows


def test_schema_drift_is_reported_with_lossy_cast_counts(inbox):
    trips = [
        make_trip(ehail_fee=1.95, passenger_count=2**53 + 1),
        make_trip(ehail_fee=1.95, passenger_count=2**63 - 1),
        make_trip(ehail_fee=math.nan, passenger_count=2**60),
        make_trip(ehail_fee=3e9, passenger_count=None),
        make_trip(ehail_fee=-2.0),
        make_trip(ehail_fee=None),
    ]
    types = {"ehail_fee": "double", "passenger_count": "bigint", "VendorID": "int"}
    inbox.write(GREEN_JANUARY, trips, types={**types, "Note": "string"})
    findings_df = check_schemas(inbox, [inbox.original(GREEN_JANUARY)])
    assert findings_df.count() == 21
    assert collect_sorted_rows(
        findings_df.filter("status != 'ok'").drop("table_name")
    ) == [
        ("ehail_fee", "int", "double", "cast", 4, True),
        ("note", None, "string", "surplus", 0, True),
        ("passenger_count", "double", "bigint", "cast", 2, True),
        ("vendorid", "bigint", "int", "cast", 0, True),
    ]


def test_invalid_files_are_reported_without_aborting_check(inbox):
    inbox.write(GREEN_JANUARY, [make_trip()], types={"tip_amount": None})
    # Write dummy bytes to simulate a corrupt upload.
    Path(inbox.original(YELLOW_JANUARY).path).write_bytes(b"PAR1 cut off")
    deliveries = map(inbox.original, [GREEN_JANUARY, YELLOW_JANUARY, YELLOW_FEBRUARY])
    findings_df = check_schemas(inbox, list(deliveries))
    assert findings_df.filter("loadable").isEmpty()
    assert collect_sorted_rows(
        findings_df.filter("status = 'missing'").groupBy("table_name").count()
    ) == [
        (GREEN_JANUARY.name, 1),
        (YELLOW_JANUARY.name, 19),
        (YELLOW_FEBRUARY.name, 19),
    ]


def test_only_misdelivered_sample_file_is_unloadable(spark, sample, sample_database):
    findings_df = queries.source_schema_check(spark, sample)
    assert findings_df.select("table_name").distinct().count() == 12
    unloadable_tables = set(
        collect_sorted_rows(findings_df.filter("NOT loadable"), "table_name")
    )
    assert unloadable_tables == {("fhvhv_tripdata_2023_05",)}

    march_table = "green_tripdata_2023_03"
    fractional_fee_count = sample_database.sql(
        f"SELECT count(*) FROM {march_table} WHERE ehail_fee % 1 <> 0"
    )
    fee_findings_df = findings_df.filter(
        f"table_name = '{march_table}' AND column_name = 'ehail_fee'"
    )
    assert (
        collect_sorted_rows(fee_findings_df, "lossy_values")
        == fractional_fee_count.fetchall()
    )
