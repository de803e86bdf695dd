"""Encode full texts as token ids using a byte-level BPE vocabulary.

A byte-level BPE tokenizer never merges a word with the whitespace or punctuation that follows it. Texts are
split into segments at those boundaries, and only segments missing from the worker's cache are tokenized. This
is many times faster and produces the same ids.
"""

import codecs
import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tieout.llm.arrays import run_offsets, concat_ranges
from tieout.llm.text import as_bytes, to_binary_array, iter_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Encoding needs many times the input size in memory, so use smaller slices than the default.
ENCODED_BYTES = 1 << 19

# Per-worker cache capacity: segment slots (overwritten on collision) and cached token ids. Each takes 16 MB.
_SLOTS, _REMEMBERED_IDS = 1 << 20, 1 << 22

# Matches segments the pre-tokenizer would not split further: Latin letters with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"

# A byte-level vocabulary maps bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


class Encoder:
    """Encodes texts as token ids on the executors.

    Args:
        path: Path to a ``tokenizers`` JSON file, which only needs to be readable from the driver. Defaults
            to ``byte_bpe_50k.json`` in the directory set by ``TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        if not _splits_at_word_boundaries(json.loads(definition)):
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
        # Python workers reuse their copy of a broadcast across tasks, so the cache stored in it persists too.
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Null text has no tokens; no special tokens are added."""
        state = self._state.value
        if "memory" not in state:
            state["memory"] = _TokenCache(state["definition"])
        segments, segment_offsets = _parts(as_bytes(texts))
        ids, token_counts = state["memory"].ids_of(segments)
        return ids, run_offsets(token_counts)[segment_offsets]

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in each text, or 0 for null."""

        @F.arrow_udf("long")
        def count_tokens(texts: pa.Array) -> pa.Array:
            counts = np.empty(len(texts), np.int64)
            for chunk in iter_slices(texts, ENCODED_BYTES):
                counts[chunk] = np.diff(self.encode(texts[chunk])[1])
            return pa.array(counts)

        return count_tokens(text)


class _TokenCache:
    """Direct-mapped cache of token ids. Half of a segment's 128-bit hash selects the slot; the rest verifies a hit."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._slots = np.zeros(
            _SLOTS, [("check", np.int64), ("start", np.int32), ("size", np.int32)]
        )
        self._ids = np.empty(_REMEMBERED_IDS, np.uint32)
        self._used = 0

    def ids_of(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the given segments and the token count of each."""
        encoded = parts.dictionary_encode()
        self._make_room(encoded.dictionary.total_values_length)
        digests = b"".join(map(xxhash.xxh3_128_digest, as_bytes(encoded.dictionary)))
        keys, checksums = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        entries = self._slots[keys % _SLOTS]

        misses = np.flatnonzero(entries["check"] != checksums)
        new_ids, offsets = self._tokenize(encoded.dictionary.take(misses))
        entries[misses] = np.rec.fromarrays(
            [checksums[misses], self._used + offsets[:-1], np.diff(offsets)],
            entries.dtype,
        )
        self._ids[self._used : self._used + len(new_ids)] = new_ids
        self._used += len(new_ids)
        self._slots[keys[misses] % _SLOTS] = entries[misses]

        starts, token_counts = (
            entries[field][encoded.indices.to_numpy()] for field in ("start", "size")
        )
        return self._ids[concat_ranges(starts, token_counts)], token_counts

    def _make_room(self, id_count: int) -> None:
        """Clear the cache if ``id_count`` more ids would not fit, and grow the buffer if needed."""
        if self._used + id_count > len(self._ids):
            self._slots[:], self._used = 0, 0
        if id_count > len(self._ids):
            self._ids = np.empty(id_count, np.uint32)

    def _tokenize(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        model = self._tokenizer.model

        def encode(segment: bytes, is_plain_word: bool) -> list[int]:
            if is_plain_word:
                return [
                    token.id
                    for token in model.tokenize(
                        codecs.charmap_decode(segment, "strict", _BYTE_TO_UNICODE)[0]
                    )
                ]
            return self._tokenizer.encode(
                segment.decode(), add_special_tokens=False
            ).ids

        plain_word_mask = pc.match_substring_regex(
            parts.cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        ids = list(
            map(
                encode,
                *(
                    values.to_numpy(zero_copy_only=False)
                    for values in (parts, plain_word_mask)
                ),
            )
        )
        return np.fromiter(chain.from_iterable(ids), np.uint32), run_offsets(
            list(map(len, ids))
        )


def _parts(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at unambiguous word boundaries and return the segments with per-text offsets."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_offsets = run_offsets([len(text) for text in texts])
    current = data[2:]
    prev = data[1:-1]
    prev2 = data[:-2]
    # Visible ASCII characters and those from U+00C0 to U+07FF are never whitespace.
    follows_word = ((prev > 0x20) & (prev < 0x7F)) | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = follows_word & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[2:-1] |= (
        (prev >= ord("a"))
        & (prev <= ord("z"))
        & ((current == ord(".")) | (current == ord(",")))
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(joined, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            definition[step] for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(rf"[\s.,]|{_PLAIN_WORD_PATTERN}", token["content"])
            for token in definition["added_tokens"]
        )
    )
