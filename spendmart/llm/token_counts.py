"""Token counting under a unigram vocabulary, without materializing the tokens (Kudo, 2018).

The best segmentation of a word's first n characters doesn't depend on the rest of the word. Distinct words are therefore
inserted into a trie, where each new node stores the forward score and token count of its prefix, so all words with that
prefix share the computation. A word's token count is stored at its last node.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from spendmart.llm.tasks import (
    select_id_and_text,
    map_texts,
    cache_per_worker,
    sum_segments,
)
from spendmart.llm.words import WordCache, split_at_word_starts, map_words

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for an unknown character.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Read the log probability of each normal (non-special) piece of a SentencePiece model.

    A BPE model stores ranks instead, which are converted to probabilities using Zipf's law. The resulting token counts
    are close to that model's own, but not identical.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
            piece_id
        )
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(
    docs: DataFrame,
    piece_scores: Mapping[str, float],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_pre_tokens``, and the ``n_tokens`` of its most likely segmentation.

    As in SentencePiece, a space is prepended to the text, and a pre-token is a word with its leading spaces. An unknown
    character falls back to one token per byte. Ties go to the segmentation with the fewest tokens. Empty texts count 0.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, _build_word_token_counter, dict(piece_scores)
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
        )
        words, offsets = split_at_word_starts(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), _mark_space_run_starts
        )
        return [
            np.diff(offsets),
            sum_segments(get_counter()(words).to_numpy(), offsets),
        ]

    return map_texts(
        select_id_and_text(docs, id_column, text_column),
        count_batch,
        {"n_pre_tokens": "bigint", "n_tokens": "bigint"},
    )


class PieceTable:
    """Lookup table of piece scores. Prefixes that aren't pieces themselves map to -inf; other strings have no entry."""

    def __init__(self, piece_scores: Mapping[str, float]):
        self.scores = {
            piece[:end]: -math.inf
            for piece in piece_scores
            for end in range(1, len(piece))
        } | piece_scores
        self.unknown_score = min(piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY


class ForwardTrie:
    """Trie that stores the score and token count of each word prefix's best segmentation. Node 0 is the root."""

    def __init__(self, pieces: PieceTable):
        self._pieces = pieces
        self._children: dict[tuple[int, str], int] = {}
        self._scores, self._counts = [0.0], [0]
        # Per node, the length of the longest suffix that is a prefix of a piece. No piece ending later can start earlier.
        self._reaches = [0]

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, word: str) -> int:
        """Insert any missing prefixes of ``word`` and return its token count."""
        path = [0]
        for character in word:
            node = self._children.setdefault((path[-1], character), len(self._scores))
            if node == len(self._scores):
                self._add_node(word, path)
            path.append(node)
        return self._counts[path[-1]]

    def _add_node(self, word: str, ancestors: list[int]) -> None:
        get_score = self._pieces.scores.get
        scores = self._scores
        counts = self._counts
        end, parent = len(ancestors), ancestors[-1]
        best_score, best_count, lookback = -math.inf, 0, 0
        if get_score(word[end - 1], -math.inf) == -math.inf:
            best_score = scores[parent] + self._pieces.unknown_score
            best_count = counts[parent] + len(word[end - 1].encode())
        for start in range(end - 1 - self._reaches[parent], end):
            if (piece_score := get_score(word[start:end])) is not None:
                lookback = lookback or end - start
                start_node = ancestors[start]
                score = scores[start_node] + piece_score
                if score > best_score or (
                    score == best_score and counts[start_node] + 1 < best_count
                ):
                    best_score = score
                    best_count = counts[start_node] + 1
        scores.append(best_score)
        counts.append(best_count)
        self._reaches.append(lookback)


def _build_word_token_counter(piece_scores: dict[str, float]) -> WordCache:
    """Build a cached token counter. Each batch's new words share a trie; only the counts are kept, to bound memory."""
    pieces = PieceTable(piece_scores)
    return WordCache(
        lambda words: map_words(ForwardTrie(pieces).insert, words, pa.int64())
    )


def _mark_space_run_starts(data: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    return is_space & ~np.roll(is_space, 1)
