"""Run NumPy and Arrow code inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from farehouse import filesystem
from farehouse.session import get_checkpoint_dir

# Kernels need about 50 bytes of working memory per byte of input text.
SLICE_BYTES = 2**20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES

_ROW_BYTES = 256
_ARCHIVE = "farehouse_tasks.zip"
_SHIP_PACKAGE_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, even if it is not installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    loaded_from_archive = not package_dir.is_dir()
    with _SHIP_PACKAGE_LOCK:
        if not loaded_from_archive and not any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            archive_path = f"{filesystem.create_temp_folder(spark, get_checkpoint_dir(spark))}/{_ARCHIVE}"
            filesystem.write_bytes(spark, archive_path, _zip_package(package_dir))
            sc.addPyFile(filesystem.qualify_path(spark, archive_path))


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the package, and cap the Arrow batch size unless the session already sets a limit.

    Each running task holds several off-heap copies of its batch, in the JVM and in Python. At
    Spark's default batch size, these exhaust the executor's memory overhead. The limit is left set
    because Spark only reads it at execution time. It does not affect results.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def sanitized_text() -> Column:
    """Return the ``text`` column as the non-null, valid UTF-8 that kernels expect."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each exceeding ``slice_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_text_kernel(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to slices of ``text`` in an Arrow UDF. No other column leaves the JVM."""
    prepare_text_tasks(spark)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[row_slice])
                for row_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return arrow_udf(apply_to_slices, return_type)(sanitized_text())


def _zip_package(package_dir: Path) -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in [*package_dir.rglob("*.py"), *package_dir.rglob("*.toml")]:
            archive.write(file, file.relative_to(package_dir.parent))
    return buffer.getvalue()
