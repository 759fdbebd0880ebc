"""Accepted-value checks for categorical columns, which the quality rule doesn't validate."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from farehouse.schemas import BATCH

# The documented values of each categorical column, as a SQL predicate fragment.
KNOWN_CODES = {
    "vendor_id": "IN (1, 2, 6)",
    "rate_code": "IN (1, 2, 3, 4, 5, 99)",
    "payment_type": "IN (0, 1, 2, 3, 4)",
    "trip_type": "IN (1, 2)",
    "store_and_fwd_flag": "IN ('Y', 'N')",
    "pickup_zone": "BETWEEN 1 AND 265",
    "dropoff_zone": "BETWEEN 1 AND 265",
}


def find_unknown_codes(
    trips: DataFrame, known_codes: Mapping[str, str] = KNOWN_CODES
) -> DataFrame:
    """Count ``trips`` per batch, column and undocumented ``value``, ignoring nulls.

    These values would appear as separate groups in reports that group by the column.
    """
    predicates = {name: f"NOT ({name} {codes})" for name, codes in known_codes.items()}
    unknown_exprs = [
        f"IF({predicate}, string({name}), NULL) AS {name}"
        for name, predicate in predicates.items()
    ]
    return (
        trips.filter(" OR ".join(predicates.values()))
        .selectExpr(BATCH, *unknown_exprs)
        .unpivot(BATCH, list(known_codes), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy(BATCH, "column_name", "value")
        .agg(count("*").alias("trips"))
    )
