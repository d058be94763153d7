"""Vectorized text processing on flat NumPy arrays, for use inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text a task processes at a time. Temporary arrays use tens of times as much memory.
CHUNK_BYTES = 2**19

# Lookup tables that mark which byte values are word characters.
NOT_BLANK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Strings:
    """Byte strings stored as spans of a shared buffer."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Strings":
        """Build contiguous strings from an Arrow string or binary array. Nulls become empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        content = data[int(offsets[0]) : int(offsets[-1])].to_pybytes() if data else b""
        return cls(content, offsets[:-1] - offsets[0], np.diff(offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def __iter__(self) -> Iterator[bytes]:
        ends = self.starts + self.lengths
        return map(
            self.data.__getitem__, map(slice, self.starts.tolist(), ends.tolist())
        )

    def take(self, indices: np.ndarray) -> "Strings":
        return Strings(self.data, self.starts[indices], self.lengths[indices])

    def decoded(self) -> list[str]:
        """Decode to Python strings, replacing invalid UTF-8 with U+FFFD."""
        return [value.decode(errors="replace") for value in self]

    def lower(self) -> "Strings":
        """Convert ASCII letters to lowercase."""
        return Strings(self.data.lower(), self.starts, self.lengths)

    def heads(self) -> np.ndarray:
        """Return each string's first eight bytes, zero-padded, as a little-endian integer."""
        windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        return windows[self.starts] & LOW_BYTES[np.minimum(self.lengths, 8)]

    def words(self, word_bytes: bytes) -> tuple["Strings", np.ndarray]:
        """Split contiguous strings into words. String i has words `offsets[i]:offsets[i + 1]`."""
        in_word = np.frombuffer(b"\0" + self.data.translate(word_bytes) + b"\0", bool)
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[self.starts] = False
        starts = np.flatnonzero(in_word[1:] & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        offsets = np.append(np.searchsorted(starts, self.starts), len(starts))
        return Strings(self.data, starts, ends - starts), offsets

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each string, reading it in eight-byte blocks."""
        totals = self.heads() + self.lengths.astype(np.uint64) * GOLDEN
        long_idx = np.flatnonzero(self.lengths > 8)
        block_counts = (self.lengths[long_idx] - 1) >> 3
        row_idx = np.repeat(long_idx, block_counts)
        offsets = 8 * concat_ranges(1, block_counts)
        blocks = Strings(
            self.data, self.starts[row_idx] + offsets, self.lengths[row_idx] - offsets
        )
        np.add.at(
            totals,
            row_idx,
            splitmix64(blocks.heads() + offsets.astype(np.uint64) * GOLDEN),
        )
        return splitmix64(totals)

    def content(self) -> np.ndarray:
        """Return the concatenated bytes of all strings."""
        return np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts, self.lengths)
        ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[pa.Array], Strings]]:
    """Split batches into chunks of whole rows, with about `CHUNK_BYTES` in the last column.

    Yields the leading columns of each chunk, and its last column as `Strings`.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        _, starts = np.unique(
            lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES, return_index=True
        )
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            *other_columns, text_column = batch.slice(start, end - start).columns
            yield other_columns, Strings.of(text_column)


def map_texts(
    rows: DataFrame, func: Callable[[Strings], Sequence], output_ddl: str
) -> DataFrame:
    """Replace the last column (string or binary) with the columns declared in `output_ddl`.

    `func` receives a chunk of values and returns one array per new column, with a result per value.
    """
    schema = StructType(rows.schema.fields[:-1] + StructType.fromDDL(output_ddl).fields)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for other_columns, texts in iter_chunks(batches):
            yield pa.record_batch([*other_columns, *func(texts)], schema=arrow_schema)

    return rows.mapInArrow(map_batches, schema)
