"""Byte-level BPE encoding and decoding that matches the ``tokenizers`` library for the same tokenizer file."""

import heapq
import json
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from spendmart.llm.tasks import (
    SLICE_BYTES,
    select_id_and_text,
    map_texts,
    sizes_to_offsets,
    cache_per_worker,
    iter_chunk_bounds,
)
from spendmart.llm.tokenizer import TOKEN_IDS_TYPE, WordwiseEncoder, is_plain_byte_bpe
from spendmart.llm.words import map_words

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Scanning for the lowest merge rank takes quadratic time, so words longer than this many bytes use a heap instead.
SHORT_WORD_THRESHOLD = 256

_NO_MERGE = sys.maxsize
_LAST_LATIN_CHAR = "\u024f"


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``token_ids``. Special tokens in the text are encoded, but none are added."""
    get_codec = _broadcast_codec(docs, tokenizer_path)
    texts_df = select_id_and_text(docs, id_column, text_column)
    return map_texts(
        texts_df, lambda texts: [get_codec().encode(texts)], {"token_ids": "array<int>"}
    )


def decode_documents(
    encoded_df: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode token ids and return ``doc_id`` and ``text``, keeping special tokens in the text.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_codec = _broadcast_codec(encoded_df, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_chunk_bounds(
                batch["ids"].value_lengths().to_numpy(), SLICE_BYTES
            ):
                chunk = batch.slice(start, end - start)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": get_codec().decode(chunk["ids"]),
                    }
                )

    ids = F.coalesce(F.col(ids_column).try_cast("array<int>"), F.array()).alias("ids")
    input_df = encoded_df.select(F.col(id_column).cast("bigint").alias("doc_id"), ids)
    return input_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def encode_and_decode(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Round-trip documents in one pass to validate a vocabulary. Like :func:`encode_documents`, plus ``decoded`` text."""
    get_codec = _broadcast_codec(docs, tokenizer_path)
    texts_df = select_id_and_text(docs, id_column, text_column)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)]

    return map_texts(
        texts_df, round_trip, {"token_ids": "array<int>", "decoded": "string"}
    )


class BytePairCodec:
    """A BPE encoder and decoder built from the merges and vocabulary in a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if not is_plain_byte_bpe(config):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")

        model = config["model"]
        alphabet = _build_byte_alphabet()
        token_bytes = {
            token: token.translate(alphabet).encode("latin-1")
            for token in model["vocab"]
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ids = {
            token_bytes[token]: token_id for token, token_id in model["vocab"].items()
        }
        self._ranks = {
            (token_bytes[left], token_bytes[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        id_to_token = {token_id: token for token, token_id in self._ids.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )

        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._latin_split = regex.compile(SPLIT_PATTERN)
        self._any_split = Split(Regex(SPLIT_PATTERN), "isolated")
        self._by_word = WordwiseEncoder(
            config, lambda words: map_words(self._encode_text, words, TOKEN_IDS_TYPE)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._by_word(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(is_in_range, ids, None)).fill_null(b"")
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                sizes_to_offsets(id_lists.value_lengths().to_numpy()), tokens
            ),
            b"",
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def merge_by_scanning(self, word: bytes) -> list[int]:
        """Apply BPE merges by repeatedly scanning for the lowest rank, and return the word's token boundaries.

        ``ranks[i]`` is the merge rank of the two tokens on either side of ``bounds[i + 1]``.
        """
        get_rank = self._ranks.get
        bounds = list(range(len(word) + 1))
        ranks = [
            get_rank((word[i - 1 : i], word[i : i + 1]), _NO_MERGE)
            for i in range(1, len(word))
        ]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            del bounds[i + 1], ranks[i]
            merged = word[bounds[i] : bounds[i + 1]]
            if i > 0:
                ranks[i - 1] = get_rank(
                    (word[bounds[i - 1] : bounds[i]], merged), _NO_MERGE
                )
            if i < len(ranks):
                ranks[i] = get_rank(
                    (merged, word[bounds[i + 1] : bounds[i + 2]]), _NO_MERGE
                )
        return bounds

    def merge_by_heap(self, word: bytes) -> list[int]:
        """Return the same boundaries as :meth:`merge_by_scanning` in O(n log n) time. Stale heap entries are skipped."""
        next_bound = {bound: bound + 1 for bound in range(len(word))}
        prev_bound = {end: start for start, end in next_bound.items()}
        heap = []

        def push_merge(middle: int) -> None:
            if middle in prev_bound and middle in next_bound:
                start = prev_bound[middle]
                end = next_bound[middle]
                if (
                    rank := self._ranks.get((word[start:middle], word[middle:end]))
                ) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for bound in range(len(word)):
            push_merge(bound)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_bound.get(start) == middle and next_bound[middle] == end:
                next_bound[start], prev_bound[end] = next_bound.pop(
                    middle
                ), prev_bound.pop(middle)
                push_merge(start)
                push_merge(end)
        return [*next_bound, len(word)]

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                ids.append(self._special_ids[segment])
                continue
            for word in map(str.encode, self._split(segment)):
                bounds = (
                    self.merge_by_scanning(word)
                    if len(word) <= SHORT_WORD_THRESHOLD
                    else self.merge_by_heap(word)
                )
                ids += [self._ids[word[start:end]] for start, end in pairwise(bounds)]
        return ids

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` into words.

        Regex engines disagree on recent Unicode additions, so text beyond the Latin range uses the ``tokenizers`` engine.
        """
        if text.isascii() or max(text) <= _LAST_LATIN_CHAR:
            return self._latin_split.findall(text)
        return [word for word, _ in self._any_split.pre_tokenize_str(text)]


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Callable[[], BytePairCodec]:
    return cache_per_worker(
        df.sparkSession, BytePairCodec, Path(tokenizer_path).read_text("utf-8")
    )


def _build_byte_alphabet() -> dict[int, int]:
    """Map the placeholder code points in vocabulary files back to byte values.

    Printable Latin-1 bytes are stored as themselves. Space and non-printable bytes are assigned in order from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 0x100))
