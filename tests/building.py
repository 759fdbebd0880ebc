"""Builders for small monthly test files. All trips and data quality issues are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse import (
    FLEETS,
    GREEN,
    YELLOW,
    Batch,
    Feed,
    SourceFolder,
    Warehouse,
    presets,
)
from farehouse.operators.conform import accepted_trips
from farehouse.periods import add_months
from farehouse.storage.table import Table

Trip = dict[str, object]

YELLOW_JANUARY = Batch(YELLOW, date(2023, 1, 1))
YELLOW_FEBRUARY = Batch(YELLOW, date(2023, 2, 1))
GREEN_JANUARY = Batch(GREEN, date(2023, 1, 1))
GREEN_FEBRUARY = Batch(GREEN, date(2023, 2, 1))

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_TRIP = {
    "vendor_id": 2,
    "pickup_zone": 1,
    "dropoff_zone": 2,
    "passenger_count": 1,
    "trip_distance": 2.0,
    "rate_code": 1,
    "store_and_fwd_flag": "N",
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.0,
    "tip_amount": 0.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.0,
    "total_amount": 10.0,
}


def make_trip(
    pickup: datetime | str | None = "2023-01-15 08:10", minutes: float = 20, **overrides
) -> Trip:
    """Build a default trip using the common column names and apply any overrides."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    end = start and start + timedelta(minutes=minutes)
    return {
        **_DEFAULT_TRIP,
        "pickup_datetime": start,
        "dropoff_datetime": end,
        **overrides,
    }


class Inbox(SourceFolder):
    """A source folder that tests can write input files to."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        super().__init__(spark, str(folder))

    def write(
        self,
        batch: Batch,
        trips: Sequence[Trip],
        *,
        correction: bool = False,
        part: int | None = None,
        types: Mapping[str, str | None] | None = None,
    ) -> Path:
        """Write a source file or part file. ``types`` retypes or adds columns; None omits one."""
        feed = batch.feed
        source_to_common = {
            source_name: name for name, source_name in feed.common.items()
        }
        source_to_common |= {
            feed.pickup_time: "pickup_datetime",
            feed.dropoff_time: "dropoff_datetime",
        }
        columns = {
            name: pa.array(
                [trip.get(source_to_common.get(name, name.lower())) for trip in trips],
                _ARROW_TYPES[dtype],
            )
            for name, dtype in {**feed.columns, **(types or {})}.items()
            if dtype
        }
        path = Path((self.correction if correction else self.original)(batch).path)
        if part is not None:
            path /= f"part-{part}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), path)
        return path

    def deliver(
        self, batch: Batch, trips: Sequence[Trip], **options
    ) -> dict[Batch, DataFrame]:
        """Write a file and return the batch-to-DataFrame mapping that the load functions expect."""
        return {
            batch: self.spark.read.parquet(str(self.write(batch, trips, **options)))
        }

    def accepted(
        self, trips: Sequence[Trip], batch: Batch = YELLOW_JANUARY
    ) -> DataFrame:
        """Write a file and return its accepted trips with the common column names."""
        return accepted_trips(self.deliver(batch, trips))


def open_warehouse(
    spark: SparkSession, location: Path | str, feeds: Sequence[Feed] = FLEETS, **options
) -> Warehouse:
    """Open a warehouse under a unique name with no catalog entries, simulating a new session."""
    return Warehouse(spark, str(location), feeds, f"test_{uuid4().hex}", **options)


def list_data_files(table: Table) -> set[str]:
    """Return the paths of a table's Parquet files, relative to the table location."""
    folder = Path(urlparse(table.location).path)
    return {str(path.relative_to(folder)) for path in folder.rglob("*.parquet")}


def deliver_edge_case_files(inbox: Inbox) -> None:
    """Write edge-case data for every file the built-in queries read; green April is empty."""
    rng = random.Random(7)
    common_drift = {
        "passenger_count": "bigint",
        "RatecodeID": "bigint",
        "payment_type": "bigint",
    }
    drift_by_feed = {
        YELLOW: {"airport_fee": None, "Airport_fee": "double"},
        GREEN: {"ehail_fee": "double"},
    }
    trips_by_batch: dict[Batch, list[Trip]] = {}
    for batch in presets.BATCHES:
        has_drift = batch.month != presets.JANUARY
        trips = _make_edge_case_month(
            rng, batch.month, trips_by_batch.get(batch.previous, []), has_drift
        )
        trips_by_batch[batch] = [] if batch == Batch(GREEN, presets.APRIL) else trips
        inbox.write(
            batch,
            trips_by_batch[batch],
            types=common_drift | drift_by_feed[batch.feed] if has_drift else {},
        )

    # The correction drops an entire date and a few other rows, updates tips and adds a new date.
    corrected = [
        {**trip, "tip_amount": 4.0} if rng.random() < 0.1 else trip
        for trip in trips_by_batch[presets.YELLOW_MARCH][10:]
        if not trip["pickup_datetime"] or trip["pickup_datetime"].day != 1
    ]
    notes = ["", "  two\nlines ", "fare 🚕 révisé", "x" * 11_000]
    corrected += [make_trip("2023-03-20 10:00", revision_note=note) for note in notes]
    types = {
        **drift_by_feed[YELLOW],
        "passenger_count": "int",
        "revision_note": "string",
    }
    inbox.write(presets.YELLOW_MARCH, corrected, correction=True, types=types)
    inbox.write(
        presets.APP_RIDES_MAY, _make_edge_case_month(rng, presets.MAY, [], True)
    )


def deliver_empty_files(inbox: Inbox) -> None:
    """Write a zero-row version of every file the built-in queries read."""
    for batch in (*presets.BATCHES, presets.APP_RIDES_MAY):
        inbox.write(batch, [])
    inbox.write(
        presets.YELLOW_MARCH, [], correction=True, types={"revision_note": "string"}
    )


def _make_edge_case_month(
    rng: random.Random, month: date, previous_trips: Iterable[Trip], has_drift: bool
) -> list[Trip]:
    trips = [_make_edge_case_trip(rng, month, has_drift) for _ in range(120)]
    redelivered = [
        trip for trip in previous_trips if isinstance(trip["passenger_count"], int)
    ][:8]
    reversals = [
        {**trip, "total_amount": -trip["total_amount"]}
        for trip in (*trips[:6], trips[0], *redelivered[6:])
        if trip["total_amount"]
    ]
    amended = [{**trip, "total_amount": 1.0} for trip in redelivered[3:6]]
    hot_key_duplicates = [make_trip(f"{month:%Y-%m}-12 02:30")] * 70
    return [
        *trips,
        *trips[20:24],
        *redelivered[:3],
        *amended,
        *reversals,
        *hot_key_duplicates,
    ]


def _make_edge_case_trip(rng: random.Random, month: date, has_drift: bool) -> Trip:
    in_month_days = [
        month,
        month.replace(day=12),
        add_months(month, 1) - timedelta(days=1),
    ]
    out_of_month_days = [
        month - timedelta(days=1),
        add_months(month, 1),
        date(1969, 12, 31),
    ]
    day = rng.choice(in_month_days if rng.random() < 0.9 else out_of_month_days)
    start = datetime(day.year, day.month, day.day, rng.choice([0, 1, 2, 3, 23]))
    start += timedelta(seconds=rng.choice([0, 0.25, 600, 1799.5, 1800, 3599]))
    trip = make_trip(
        start,
        minutes=rng.choice([-5, 0, 0.01, 10, 20, 30, 45, 3000]),
        vendor_id=rng.choice([1, 2, 7, 6]),
        pickup_zone=rng.choice([1, 1, 2, 3, 265]),
        dropoff_zone=rng.choice([1, 2, 3, 266]),
        passenger_count=rng.choice([0, 1, 1, 2, 5]),
        payment_type=rng.choice([0, 1, 9]),
        store_and_fwd_flag=rng.choice(["N", "N", "Y", "n ", "", "Ｙ"]),
        tip_amount=rng.choice([0.0, -0.0, 2.5]),
        total_amount=rng.choice([0.0, 2.01, 10.0, 10.0, 12.5, 15.0, 17.35, 900.0]),
        congestion_surcharge=rng.choice([None, 0.0, 2.5, 2.5, -2.5]),
        airport_fee=rng.choice([None, 0.0, 1.25]),
        ehail_fee=rng.choice([None, None, 1.95, -0.5] if has_drift else [None, 2]),
    )
    if rng.random() < 0.3:
        trip[rng.choice(list(trip))] = None
    if rng.random() < 0.1:
        trip[rng.choice(YELLOW.guarded)] = -1
    if day.month in (2, 4) and rng.random() < 0.1:
        non_finite_value = math.nan if day.month == 2 else math.inf
        trip[rng.choice(["total_amount", "tip_amount", "trip_distance"])] = (
            non_finite_value
        )
    if not has_drift and day == month and rng.random() < 0.1:
        trip["passenger_count"] = math.nan
    return trip
