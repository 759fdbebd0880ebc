"""Column names and types shared by all feeds, from the silver layer onward."""

# Lineage column: the name of the row's monthly source batch.
BATCH = "transient_table_name"

# Part number within a batch loaded in increments. A batch loaded all at once has only part 0.
PART = "part"

# Audit timestamps: when a row was ingested into bronze and last written to silver.
LOADED_AT = "ingestion_datetime"
REFRESHED_AT = "__timestamp"

# Numeric load timestamp, used by the archive to distinguish loads of the same batch and date.
LOAD_ID = "load"

# The schema that silver guarantees to downstream consumers.
TRIP_COLUMNS = {
    "vendor_id": "bigint",
    "passenger_count": "double",
    "total_amount": "double",
    "pickup_date": "date",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "color": "string",
}

# The silver table also stores the lineage column, to find the dates a corrected batch had before.
SILVER_COLUMNS = {**TRIP_COLUMNS, REFRESHED_AT: "timestamp", BATCH: "string"}

# Superset of the trip columns from both fleets. Columns missing from a feed are null.
DETAIL_COLUMNS = {
    "color": "string",
    BATCH: "string",
    "vendor_id": "bigint",
    "pickup_date": "date",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_zone": "bigint",
    "dropoff_zone": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "rate_code": "double",
    "store_and_fwd_flag": "string",
    "payment_type": "double",
    "trip_type": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "ehail_fee": "int",
    "total_amount": "double",
}

GOLD_COLUMNS = {
    "pickup_date": "date",
    "pickup_hour": "int",
    "color": "string",
    "quantity": "bigint",
    "total_amount": "double",
    "passenger_count": "double",
}
GOLD_KEY = ("pickup_date", "pickup_hour", "color")
GOLD_MEASURES = ("quantity", "total_amount", "passenger_count")

ROUTE = ("pickup_zone", "dropoff_zone")

# Composite natural key for a trip, since the feeds have no trip ID.
TRIP_IDENTITY = ("color", "vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE)


def detail_columns(*names: str) -> dict[str, str]:
    """Return a name-to-type mapping for the requested detail columns, in the given order."""
    return {name: DETAIL_COLUMNS[name] for name in names}
