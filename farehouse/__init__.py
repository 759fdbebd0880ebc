"""A layered warehouse for trip records that arrive as monthly Parquet files."""

from farehouse.periods import Period
from farehouse.plans.refresh import refresh
from farehouse.sources.batches import Batch, monthly_batches
from farehouse.sources.feeds import FLEETS, GREEN, YELLOW, Feed, parse_feeds
from farehouse.sources.folder import SourceFolder
from farehouse.storage.warehouse import Warehouse

__all__ = [
    "FLEETS",
    "GREEN",
    "YELLOW",
    "Batch",
    "Feed",
    "Period",
    "SourceFolder",
    "Warehouse",
    "monthly_batches",
    "parse_feeds",
    "refresh",
]
