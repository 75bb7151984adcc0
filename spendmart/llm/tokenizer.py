"""Tokenization with the ``tokenizers`` library, encoding once per distinct word instead of once per occurrence."""

import json
import os
import string
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spendmart.llm.tasks import sizes_to_offsets, cache_per_worker
from spendmart.llm.words import WordCache, split_at_word_starts

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def is_plain_byte_bpe(config: dict) -> bool:
    """Check whether a tokenizer is plain BPE with the standard byte-level pre-tokenizer, so no token spans words."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or {" ", "\n"} & set(token["content"])
            for token in config["added_tokens"]
        )
    )


class WordwiseEncoder:
    """Encodes texts by concatenating cached per-word token ids, splitting only where a plain byte-level BPE would."""

    def __init__(self, config: dict, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._word_ids = WordCache(encode_words)
        added_token_chars = {
            character
            for token in config["added_tokens"]
            for character in token["content"]
        }
        punctuation = set(string.punctuation) - added_token_chars
        self._is_punctuation = np.array(
            [chr(byte) in punctuation for byte in range(256)]
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_at_word_starts(texts, self._starts_word)
        ids = self._word_ids(words)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(ids.value_lengths().to_numpy())[offsets], ids.flatten()
        )

    def _starts_word(self, data: np.ndarray) -> np.ndarray:
        """Mark word boundaries: punctuation after an ASCII letter, and spaces or newlines after known non-whitespace.

        Known non-whitespace is a visible ASCII character or one with a UTF-8 lead byte in C3-DF or E4-EF. Missing any
        other boundary is safe, since it only produces a longer word.
        """
        is_boundary = np.zeros(len(data), bool)
        for width, min_lead, max_lead in (
            (1, 0x21, 0x7E),
            (2, 0xC3, 0xDF),
            (3, 0xE4, 0xEF),
        ):
            is_boundary[width:] |= (data[:-width] >= min_lead) & (
                data[:-width] <= max_lead
            )
        is_boundary &= (data == ord(" ")) | (data == ord("\n"))
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        after_letters = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_boundary[1:]) + 1
        )
        is_boundary[after_letters] = self._is_punctuation[data[after_letters]]
        return is_boundary


class DocumentEncoder:
    """Encodes texts as ``tokenizers`` does without special tokens, truncation or padding, appending ``end_id`` to each."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # A Spark task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode = self._encode_each
        if is_plain_byte_bpe(config := json.loads(tokenizer_json)):
            sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            sizes |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self._token_bytes = np.array(
                [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
            )
            self._encode = WordwiseEncoder(config, self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offset into them."""
        ids = self._encode(texts)
        counts = ids.value_lengths().to_numpy()
        terminated_ids = np.insert(
            ids.flatten().to_numpy().astype("<u4"), np.cumsum(counts), self._end_id
        )
        return terminated_ids, sizes_to_offsets(counts + 1)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching those that are safe to concatenate and splitting their ids again by byte offset."""
        is_joinable = pc.match_substring_regex(words, r"^ .*[\pL!-~]$").to_numpy(
            zero_copy_only=False
        )
        joinable = words.filter(is_joinable)
        non_joinable = words.filter(~is_joinable)
        joined = list(
            map(
                "".join,
                batched(joinable.to_numpy(zero_copy_only=False), _WORDS_PER_CALL),
            )
        )
        ids = np.fromiter(chain.from_iterable(self._ask_library(joined)), np.int32)
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(pc.binary_length(joinable).to_numpy()),
        )
        encoded = pa.concat_arrays(
            [self._encode_each(non_joinable), pa.ListArray.from_arrays(offsets, ids)]
        )
        return encoded.take(np.argsort(np.argsort(is_joinable, kind="stable")))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self._ask_library(texts.to_pylist()), TOKEN_IDS_TYPE)

    def _ask_library(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], DocumentEncoder]:
    """Return a getter for the per-worker encoder. The driver reads and broadcasts the file, so executors don't need it."""
    return cache_per_worker(
        spark, DocumentEncoder, Path(tokenizer_path).read_text("utf-8"), end_id
    )
