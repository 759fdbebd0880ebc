"""Source file lineage, and the errors raised for invalid deliveries."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from farehouse import filesystem

_DELIVERY_NAME_PATTERN = re.compile(r"([^/]+_\d{4}[-_]\d{2})\.parquet")
_READ_FAILURE_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA).*"
)


class BadDeliveryError(ValueError):
    """A delivered file can't be loaded. The message gives the file name and the reason."""

    fault: str


class UnreadableFileError(BadDeliveryError):
    """The file, or one of its part files, is corrupt."""

    fault = "unreadable"


class MissingColumnsError(BadDeliveryError):
    """The file is missing columns required by its feed."""

    fault = "missing_column"


class UncastableValueError(BadDeliveryError):
    """A value in a guarded column or a trip timestamp can't be cast to its declared type."""

    fault = "uncastable"


@dataclass(frozen=True)
class Origin:
    """A delivery's name and a fingerprint that changes whenever any of its part files changes."""

    file_name: str | None
    fingerprint: str

    @classmethod
    def of_parts(cls, file_states: Mapping[str, str]) -> "Origin":
        """Build an origin from ``filesystem.get_file_states`` output, regardless of location."""
        name = _parse_delivery_name(min(file_states, default=""))
        listing = sorted(
            (path.rpartition("/")[2], state) for path, state in file_states.items()
        )
        return cls(name, hashlib.sha256(repr((name, listing)).encode()).hexdigest())

    @classmethod
    def of_rows(cls, df: DataFrame) -> "Origin":
        """Build an origin from a DataFrame's input files without opening them."""
        paths = map(unquote, df.inputFiles())
        return cls.of_parts(filesystem.get_file_states(df.sparkSession, paths))


def file_name(df: DataFrame, fallback: str) -> str:
    """Return the name of a DataFrame's source delivery for messages, or ``fallback`` if unknown."""
    paths = [] if df.isStreaming else df.inputFiles()
    return _parse_delivery_name(min(paths, default="")) or fallback


@contextmanager
def reading(delivery_name: str) -> Iterator[None]:
    """Re-raise Spark file read failures as ``UnreadableFileError`` for the given delivery."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if failure := _READ_FAILURE_PATTERN.search(str(error)):
            raise UnreadableFileError(
                f"{delivery_name} can't be read: {failure[0]}"
            ) from error
        raise


def _parse_delivery_name(path: str) -> str | None:
    return next(reversed(_DELIVERY_NAME_PATTERN.findall(path)), None)
