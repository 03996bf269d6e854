"""Shared helpers for this package's Python tasks: input preparation, batching, memory management and code shipping."""

import ctypes
import gc
import inspect
import io
import os
import sys
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import wraps
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from ticklake.session import settings
from ticklake.sources.files import Location
from ticklake.sources.scratch import new_scratch_path

# Bytes of text that a task processes at a time, regardless of Spark's Arrow batch size.
BATCH_BYTES = 4 * 1024 * 1024

Tool = TypeVar("Tool")
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_shipped_app_ids: set[str] = set()
_worker_resource_cache: dict[tuple, object] = {}


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, dropping all other columns to avoid name collisions."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_columns,
    )


def map_text_batches(
    texts: DataFrame, work: BatchTransform, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Run ``mapInArrow`` over batches that hold about ``batch_bytes`` of ``text``, or one longer document."""
    return map_batches(texts, "text", work, schema, batch_bytes)


def map_batches(
    df: DataFrame,
    column: str,
    work: BatchTransform,
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` over batches that hold about ``batch_bytes`` of a non-null string or binary column."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from work(rebatch_by_size(batches, column, batch_bytes))
        release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``batch_bytes`` of ``column``."""
    for batch in batches:
        if batch.num_rows:
            offsets, _ = flatten_bytes(batch[column])
            bounds = [
                0,
                *(np.flatnonzero(np.diff(offsets[:-1] // batch_bytes)) + 1),
                batch.num_rows,
            ]
            for start, stop in zip(bounds, bounds[1:]):
                yield batch.slice(start, stop - start)


def limit_arrow_batch_bytes(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batches sent to Python workers to about ``batch_bytes``.

    By default a batch can reach 64 MB, and both the JVM and the worker hold multiple copies of it.
    """
    return settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": batch_bytes})


def get_worker_resource(factory: Callable[..., Tool], *args: Hashable) -> Tool:
    """Return ``factory(*args)``, cached so that later tasks on the same worker can reuse its state.

    A worker lives as long as its executor, so only the most recently requested resource is cached.
    """
    key = (factory, *args)
    if key not in _worker_resource_cache:
        _worker_resource_cache.clear()
        gc.collect()
        release_memory()
        # Spark gives each task one core, so the tokenizers library must not start a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _worker_resource_cache[key] = factory(*args)
    return _worker_resource_cache[key]


def release_memory() -> None:
    """Release freed memory to the operating system. Otherwise a reused worker stays at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releasing(work: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """Wrap a grouped UDF to call ``release_memory`` after every group, since it cannot detect a task's last group."""

    @wraps(work)
    def wrapper(*tables: pa.Table) -> pa.Table:
        result = work(*tables)
        release_memory()
        return result

    wrapper.__signature__ = inspect.signature(work)
    return wrapper


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and concatenated bytes of a string or binary array without nulls."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a binary array whose row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_runs(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each run of rows, returning zero for empty runs."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
        )
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not have to be installed on them."""
    package = Path(__file__).resolve().parents[1]
    if spark.sparkContext.applicationId in _shipped_app_ids or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    fs, path = (
        Location(spark, new_scratch_path(spark, "code")) / f"{package.name}.zip"
    ).resolve()
    stream = fs.create(path)
    stream.write(buffer.getvalue())
    stream.close()
    fs.deleteOnExit(path.getParent())
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _shipped_app_ids.add(spark.sparkContext.applicationId)
