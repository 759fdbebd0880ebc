"""Reconciliation checks across the persisted layers.

Archived trips are included in the bronze and silver totals, since gold still counts them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from farehouse.functions.numbers import sums_match
from farehouse.operators.conform import delivered_rows
from farehouse.operators.frames import build_dimension_grid, union_all
from farehouse.plans import bronze, gold, landing, silver
from farehouse.schemas import GOLD_MEASURES
from farehouse.sources.batches import Batch
from farehouse.storage.warehouse import Warehouse


def reconcile(warehouse: Warehouse, batches: Sequence[Batch]) -> DataFrame:
    """Compute row, trip, amount and passenger totals per persisted layer and color.

    Bronze, silver and gold must match on every metric except row count. The landing tables of the
    given batches also include rejected rows.
    """
    landed_df = delivered_rows(landing.read_landed(warehouse, batches))
    layers = {
        landing.LAYER: _with_unit_quantity(landed_df),
        **_read_accepted_layers(warehouse),
    }
    totals_df = (
        _union_layers(layers)
        .groupBy("layer", "color")
        .agg(
            count("*").alias("row_count"),
            F.sum("quantity").alias("trips"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("passenger_count").alias("passenger_count"),
        )
    )
    colors = [feed.color for feed in warehouse.feeds]
    grid_df = build_dimension_grid(warehouse.spark, layer=list(layers), color=colors)
    return grid_df.join(totals_df, ["layer", "color"], "left").fillna(
        0, ["row_count", "trips"]
    )


def find_stale_dates(warehouse: Warehouse) -> DataFrame:
    """Find the colors and pickup dates for which a layer is out of sync with its upstream layer.

    ``stale_layer`` is the first such layer. The trip counts show the size of the discrepancy; if
    they are equal, the sums differ. Returns no rows if the warehouse is up to date.
    """
    layers = _read_accepted_layers(warehouse)

    def sum_measure(layer: str, measure: str) -> Column:
        return F.sum(when(col("layer") == layer, col(measure)))

    def layers_match(source: str, target: str) -> Column:
        return (
            sum_measure(source, "quantity").eqNullSafe(sum_measure(target, "quantity"))
            & sums_match(
                sum_measure(source, "total_amount"), sum_measure(target, "total_amount")
            )
            & sums_match(
                sum_measure(source, "passenger_count"),
                sum_measure(target, "passenger_count"),
            )
        )

    stale_layer = when(~layers_match("bronze", "silver"), "silver").when(
        ~layers_match("silver", "gold"), "gold"
    )
    trip_counts = [
        zeroifnull(sum_measure(name, "quantity")).alias(f"{name}_trips")
        for name in layers
    ]
    return (
        _union_layers(layers)
        .groupBy("color", "pickup_date")
        .agg(stale_layer.alias("stale_layer"), *trip_counts)
        .filter(col("stale_layer").isNotNull())
    )


def _read_accepted_layers(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        "bronze": _with_unit_quantity(bronze.read_history(warehouse)),
        "silver": _with_unit_quantity(
            bronze.union_archived_trips(warehouse, silver.read(warehouse))
        ),
        "gold": gold.read(warehouse),
    }


def _with_unit_quantity(trips: DataFrame) -> DataFrame:
    return trips.withColumn("quantity", lit(1))


def _union_layers(layers: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("layer"), "color", "pickup_date", *GOLD_MEASURES)
        for name, df in layers.items()
    )
