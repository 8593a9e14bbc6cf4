"""Helpers for processing text in Spark tasks using flat arrays and size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from refundery.session import make_importable

ASCII_SPACE = b" \t\n\v\f\r"

_CHUNK_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[pa.Array], pa.Array]


def prepare_text_tasks(spark: SparkSession) -> None:
    """Make the library importable on executors and limit Arrow batches to the chunk size, unless already configured."""
    make_importable(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _CHUNK_BYTES)


def text_or_empty(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str, result_type: str, make_transform: Callable[[], TextFunction]
) -> Column:
    """Map each text to one value using an Arrow UDF.

    Each task calls `make_transform` once and applies the returned function to every chunk.
    """
    prepare_text_tasks(SparkSession.active())

    @F.arrow_udf(result_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(make_transform(), iter_chunks(batches))

    return transform_batches(text_or_empty(text))


def iter_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into chunks of a few megabytes. An individual text is never split."""
    for texts in batches:
        for row_slice in iter_slices(pc.binary_length(texts).to_numpy()):
            yield texts[row_slice]


def iter_slices(sizes: np.ndarray, limit: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below `limit`."""
    return runs(sizes_to_offsets(sizes)[:-1] // limit)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
        )
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given contiguous group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a non-null string or binary array, and its offsets."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_flat_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat byte buffer and its offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


class SegmentRewriter:
    """Rewrites texts segment by segment, calling the expensive `convert` only on cache misses.

    Most words in a corpus are repeats. Distinct segments and their results are kept in an LRU cache
    of at most `memory_bytes`. It is backed by Arrow arrays, so cache hits never become Python objects.
    """

    def __init__(self, convert: TextFunction, memory_bytes: int = 24 << 20):
        self._convert = convert
        self._memory_bytes = memory_bytes
        self._segments = self._results = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array, split_offsets: np.ndarray) -> pa.Array:
        """Convert each text's segments and concatenate the results. See `split_segments` for `split_offsets`."""
        segments, text_offsets = split_segments(texts, split_offsets)
        encoded = segments.dictionary_encode()
        data, offsets = to_flat_bytes(
            self._results_of(encoded.dictionary).take(encoded.indices)
        )
        return from_flat_bytes(data, offsets[text_offsets])

    def _results_of(self, segments: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._segments, value_set=segments)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(segments)), hits)
        results = pa.concat_arrays(
            [
                self._results.filter(match_indices.is_valid()),
                self._convert(segments.take(misses)),
            ]
        )
        results = results.take(np.argsort(np.concatenate([hits, misses])))
        self._segments = pa.concat_arrays(
            [segments, self._segments.filter(match_indices.is_null())]
        )
        self._results = pa.concat_arrays(
            [results, self._results.filter(match_indices.is_null())]
        )
        while self._segments.nbytes + self._results.nbytes > self._memory_bytes:
            num_retained = len(self._segments) * 15 // 16
            self._segments, self._results = (
                self._segments[:num_retained],
                self._results[:num_retained],
            )
        return results


def split_segments(
    texts: pa.Array, split_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each of the `split_offsets` in their flat byte buffer.

    Returns the segments and each text's offset into the segment array.
    """
    data, offsets = to_flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_offsets] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_flat_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
