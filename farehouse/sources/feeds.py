"""Feed configuration: the settings that jobs need to process each type of monthly file."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from importlib import resources

from farehouse.schemas import BATCH, LOADED_AT
from farehouse.sqltext import validate_identifier


@dataclass(frozen=True)
class Feed:
    """A feed's declared schema, quality rule and mapping to the common columns.

    See ``feeds.toml`` in this package for field descriptions and the built-in feeds.
    """

    name: str
    color: str
    pickup_time: str
    dropoff_time: str
    columns: Mapping[str, str] = field(hash=False)
    pickup_date: str = "pickup_date"
    guarded: Sequence[str] = field(default=(), hash=False)
    optional: Sequence[str] = field(default=(), hash=False)
    common: Mapping[str, str] = field(default_factory=dict, hash=False)
    keep_nulls: bool = False
    quarantine: bool = False

    def __post_init__(self) -> None:
        validate_identifier(self.name)
        validate_identifier(self.color)
        referenced_columns = {
            self.pickup_time,
            self.dropoff_time,
            *self.guarded,
            *self.optional,
        }
        if undeclared := sorted(referenced_columns - set(self.columns)):
            raise ValueError(
                f"Feed {self.name} uses undeclared columns: {', '.join(undeclared)}."
            )

    @property
    def bronze_columns(self) -> dict[str, str]:
        """The bronze schema: declared columns, then pickup date, lineage and load timestamp."""
        return {
            **self.columns,
            self.pickup_date: "date",
            BATCH: "string",
            LOADED_AT: "timestamp",
        }

    def with_column(self, name: str, data_type: str) -> "Feed":
        """Return a copy of the feed with a new column, marked optional so older files still load."""
        return replace(
            self,
            columns={**self.columns, name: data_type},
            optional=(*self.optional, name),
        )

    def missing_columns(self, file_columns: Sequence[str]) -> list[str]:
        """Return the required columns missing from ``file_columns``, ignoring case."""
        present_or_optional = {name.lower() for name in (*file_columns, *self.optional)}
        return [
            name for name in self.columns if name.lower() not in present_or_optional
        ]


def parse_feeds(toml_text: str) -> dict[str, Feed]:
    """Parse a TOML string into feeds keyed by color."""
    feeds = [
        Feed(name, **settings) for name, settings in tomllib.loads(toml_text).items()
    ]
    feeds_by_color = {feed.color: feed for feed in feeds}
    if len(feeds_by_color) < len(feeds):
        raise ValueError("Every feed needs a color of its own.")
    return feeds_by_color


BUILT_IN_FEEDS = parse_feeds(
    resources.files(__package__).joinpath("feeds.toml").read_text("utf-8")
)
GREEN = BUILT_IN_FEEDS["green"]
YELLOW = BUILT_IN_FEEDS["yellow"]
APP_RIDES = BUILT_IN_FEEDS["fhvhv"]
FLEETS = (GREEN, YELLOW)
