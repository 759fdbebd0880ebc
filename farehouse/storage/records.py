"""Versioned JSON records for warehouse metadata, such as table schemas."""

import json
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession

from farehouse import filesystem


@dataclass(frozen=True)
class MetadataRecord:
    """A versioned JSON object stored in its own directory.

    Each update writes a new numbered file, so an interrupted write leaves the prior version intact.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        """Return the latest valid version, or an empty dict if there is none."""
        for version in reversed(
            range(filesystem.count_entries(self.spark, self.folder))
        ):
            with suppress(json.JSONDecodeError):
                return json.loads(
                    filesystem.read_bytes(self.spark, self._file(version))
                )
        return {}

    def write(self, value: dict) -> None:
        """Write ``value`` as a new version if it differs from the current one."""
        payload = json.dumps(value)
        if json.loads(payload) != self.read():
            version = filesystem.count_entries(self.spark, self.folder)
            filesystem.write_bytes(self.spark, self._file(version), payload.encode())

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:06}.json"
