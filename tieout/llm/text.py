"""Executor-side helpers for batching, splitting and hashing text. Null text is treated as empty."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tieout.llm.arrays import run_offsets, batch_slices

# Word separator bytes. All other bytes, including those of non-ASCII characters, are treated as part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts, with A-Z lowercased. Text i spans ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def iter_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES, bytes_per_row: int = 16
) -> Iterator[slice]:
    """Yield row slices of roughly ``target_bytes``, so that memory usage does not depend on Spark's batch size."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + bytes_per_row, target_bytes
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly ``target_bytes`` of ``text``."""
    for batch in batches:
        for chunk in iter_slices(batch["text"], target_bytes):
            yield batch[chunk]


def as_bytes(texts: pa.Array) -> list[bytes]:
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and its value offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into words and dictionary-encode them with a vocabulary local to this batch."""
    contents = as_bytes(texts)
    joined = b" ".join([b"", *contents, b""]).lower()
    is_word_byte = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    encoded = to_binary_array(
        joined.translate(None, separators), run_offsets(ends - starts)
    ).dictionary_encode()
    text_offsets = run_offsets([len(content) + 1 for content in contents])
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value, deterministic across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )
