"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sandglass.sources.files import SharedFiles
from sandglass.sources.scratch import new_scratch_path

# Intermediate arrays use tens of bytes per byte of text, so this limits worker memory to a few hundred MB.
SLICE_SIZE = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def make_sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of whole rows from a non-null string or list column."""
    prepare_workers(spark)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in split_by_size(get_value_sizes(batch), slice_size):
                yield func(batch[row_slice])

    return F.arrow_udf(apply_in_slices, return_type)


def split_by_size(sizes: np.ndarray, slice_size: int = SLICE_SIZE) -> list[slice]:
    """Split rows into contiguous slices, each no larger than ``slice_size`` excluding its last row."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // slice_size, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def get_value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and each text's offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    # Leading or trailing whitespace produces empty strings.
    is_word = get_value_sizes(words) > 0
    return (
        words.filter(is_word),
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the session's Python workers so they can import it without having it installed.

    Also lower the Arrow batch size to ``SLICE_SIZE`` unless the session already sets it. Several copies of a batch
    and its results are held off-heap, which can run an executor out of memory at Spark's default batch size.
    """
    sc = spark.sparkContext
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_SIZE))
    if sc in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = new_scratch_path(spark, "code")
    zip_name = f"{_PACKAGE_DIR.name}-sources.zip"
    SharedFiles(spark, scratch_dir).create_bytes(zip_name, buffer.getvalue())
    sc.addPyFile(f"{scratch_dir}/{zip_name}")
    _prepared_contexts.add(sc)
