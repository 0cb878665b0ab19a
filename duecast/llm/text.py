"""Vectorized tokenization of Arrow text columns, without allocating a Python object per token."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from duecast.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_batch_ranges,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
)
from duecast.operators.tasks import arrow_type

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text processed at a time, to bound task memory. A longer text is processed as its own chunk.
CHUNK_BYTES = 2**20

_LEADING_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in a contiguous UTF-8 buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def chunks(self) -> Iterator[tuple[int, Texts]]:
        """Yield ``(start_row, chunk)`` pairs of about ``CHUNK_BYTES`` each, without splitting any text."""
        for start_row, end_row in iter_batch_ranges(self.bounds, CHUNK_BYTES):
            bounds = self.bounds[start_row : end_row + 1]
            yield start_row, Texts(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )

    def column(self) -> pa.Array:
        """Return the texts as a binary column."""
        return self._cut_at(self.bounds)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract arbitrary byte ranges as a binary column."""
        data = memoryview(self.data)
        return pa.array(
            [
                bytes(data[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )

    def eights(self) -> np.ndarray:
        """Return the 8-byte window starting at each byte offset as a little-endian uint64."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def spans(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        return Spans(self, *find_runs(mask, self.bounds))

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        return self.spans((self.data != 0x20) & ~self.between("\t", "\r"))

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def letters(self) -> np.ndarray:
        """Return a byte mask of ASCII letters and non-ASCII characters, except U+0080-U+00BF and U+2000-U+2FFF."""
        mask = self.between("a", "z") | self.between("A", "Z") | (self.data >= 0x80)
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            symbol_starts = np.flatnonzero(self.data == lead_byte)
            mask[concat_ranges(symbol_starts, np.full(len(symbol_starts), length))] = (
                False
            )
        return mask

    def _cut_at(self, offsets: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Spans:
    """Sorted, non-overlapping byte ranges in a text batch, such as its tokens."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray) -> Spans:
        return Spans(self.texts, self.starts[index], self.ends[index])

    @property
    def bounds(self) -> np.ndarray:
        """Span offsets per text: text ``i`` contains spans ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.texts.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents."""
        blocks = self.texts.eights()
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail_blocks = (
            blocks[self.starts[span_ids] + offsets]
            & _LEADING_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_blocks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_tail_blocks)[:-1],
        )
        return mix64(hashes)

    def column(self) -> pa.Array:
        """Return the spans as a binary column."""
        with_gaps = self.texts._cut_at(
            np.append(0, np.column_stack((self.starts, self.ends)))
        )
        return with_gaps.take(np.arange(1, len(with_gaps), 2))

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the spans, returning the indices and the distinct values in order of first occurrence."""
        encoded = self.column().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.view(pa.large_string())


def fold_case(strings: pa.Array) -> pa.Array:
    """Lowercase strings and replace ``ß`` with ``ss``, so that a word matches its uppercase spelling."""
    return pc.replace_substring(pc.utf8_lower(strings), "ß", "ss")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    texts = Texts.of(strings)
    return Spans(texts, texts.bounds[:-1], texts.bounds[1:]).hashes()


def is_in(strings: pa.Array, values: Iterable[str]) -> np.ndarray:
    """Return a mask of the strings that appear in ``values``."""
    return pc.is_in(strings, pa.array(list(values), strings.type)).to_numpy(
        zero_copy_only=False
    )


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD, for operators that decode it."""
    return make_valid_utf8("text")


def apply_text_udf(
    func: Callable[[Texts], pa.Array], result_type: str, text_col: Column
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF. It must return one value per text."""
    arrow_result_type = arrow_type(result_type)

    def evaluate(column: pa.Array) -> pa.Array:
        results = [
            func(chunk).cast(arrow_result_type)
            for _, chunk in Texts.of(column).chunks()
        ]
        return pa.chunked_array(results, arrow_result_type).combine_chunks()

    return arrow_udf(evaluate, result_type)(text_col)


def map_text_batches(
    df: DataFrame, func: Callable[[Texts, pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map ``func`` over each chunk of the ``text`` column and the corresponding slice of the record batch."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start_row, chunk in Texts.of(batch["text"]).chunks():
                yield func(chunk, batch.slice(start_row, len(chunk)))

    return df.mapInArrow(process_batches, schema)
