"""Vectorized splitting of text batches into words, without creating a Python object per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendmart.llm.tasks import sizes_to_offsets

# Size limit of the per-worker word cache: about 700,000 words with their token ids.
MAX_CACHE_BYTES = 24 << 20


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and each text's offset into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the flattened words and each text's offset into them."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten().cast(pa.string()), sizes_to_offsets(
        pc.list_value_length(words).fill_null(0).to_numpy()
    )


def split_at_word_starts(
    texts: pa.Array, mark_word_starts: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Losslessly split ``texts`` before each marked byte, returning the parts and each text's offset into them."""
    data, text_offsets = to_utf8_bytes(texts)
    is_boundary = np.append(mark_word_starts(data), True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return parts, np.searchsorted(boundaries, text_offsets)


class WordCache:
    """LRU cache that applies ``func`` only to distinct uncached words. Eviction affects speed, never results."""

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = func
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = func(self._words)
        self._ages = np.zeros(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        cache_indices = self._places_of(encoded.dictionary)
        results = self._results.take(cache_indices).take(encoded.indices)
        self._ages += 1
        self._ages[cache_indices] = 0
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            recent_indices = np.argsort(self._ages, kind="stable")[
                : len(self._ages) * 3 // 4
            ]
            self._words, self._results = self._words.take(
                recent_indices
            ), self._results.take(recent_indices)
            self._ages = self._ages[recent_indices]
        # Growing the cache copies it, and Arrow would otherwise retain the old copies' memory for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        return results

    def _places_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each of ``distinct_words``, computing and inserting any that are missing."""
        # Build the hash table on the input words and probe it with the cached words, which keeps the table small.
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        missing_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(missing_words)
        )
        self._words = pa.concat_arrays([self._words, missing_words])
        self._results = pa.concat_arrays([self._results, self._compute(missing_words)])
        self._ages = np.pad(self._ages, (0, len(missing_words)))
        return cache_indices


def map_words(
    func: Callable[[str], object], words: pa.Array, result_type: pa.DataType
) -> pa.Array:
    return pa.array(list(map(func, words.to_numpy(zero_copy_only=False))), result_type)
