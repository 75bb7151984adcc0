import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies

from spendmart.llm import queries
from spendmart.llm.packing import OpenWindows, Packing, Piece, Window, pack_documents
from spendmart.llm.tasks import sizes_to_offsets
from tests.llm.support import documents, make_edge_case_documents, prose
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

SHORT_DOCUMENTS = [(900 + n_words, prose(n_words, n_words)) for n_words in range(40)]


def make_document(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, 0, length, np.arange(length))


def piece_lengths(windows: list[Window]) -> list[list[int]]:
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


def test_uses_best_fit_and_evicts_fullest_window_when_none_fits():
    packer = OpenWindows(Packing(sequence_length=10, open_windows=2, max_padding=10))
    emitted = [
        piece_lengths(packer.place(make_document(0, length)))
        for length in (5, 7, 2, 6, 5)
    ]
    assert emitted == [[], [], [], [[7, 2]], [[5, 5]]]
    assert piece_lengths(packer.windows) == [[6]]


@given(
    lengths=strategies.lists(strategies.integers(1, 70), max_size=60),
    open_windows=strategies.integers(1, 6),
    max_padding=strategies.sampled_from([0, 3, 32]),
)
def test_packs_each_token_once_within_window_and_padding_limits(
    lengths, open_windows, max_padding
):
    packer, windows = OpenWindows(Packing(32, open_windows, max_padding)), []
    for doc_id, length in enumerate(lengths):
        windows += packer.place(make_document(doc_id, length))
        assert len(packer.windows) <= open_windows
    windows += packer.close()

    pieces = [piece for window in windows for piece in window.pieces]
    packed_tokens = sorted((piece.doc_id, id) for piece in pieces for id in piece.ids)
    assert packed_tokens == [
        (doc_id, id) for doc_id, length in enumerate(lengths) for id in range(length)
    ]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    assert all(
        32 - max_padding <= sum(sizes) <= 32 for sizes in piece_lengths(windows[:-1])
    )
    if max_padding == 32:
        assert len(pieces) == sum(-(-length // 32) for length in lengths)


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents() + SHORT_DOCUMENTS, []], ids=["odd", "empty"]
)
def test_packed_sequences_match_document_token_ids(
    spark, tokenizer_path, library_ids, rows
):
    packing = Packing(
        sequence_length=100, open_windows=3, max_padding=4, merge_fan_in=2, pad_id=9
    )
    sequences = collect_rows(
        pack_documents(documents(spark, rows, partitions=6), tokenizer_path, packing)
    )

    packed_tokens = Counter()
    for sequence in sequences:
        ids, pieces = (
            np.frombuffer(sequence["token_ids"], "<u4").tolist(),
            sequence["pieces"],
        )
        offsets = [*(piece["offset"] for piece in pieces), sequence["n_tokens"]]
        assert (
            offsets == sizes_to_offsets([piece["length"] for piece in pieces]).tolist()
        )
        assert ids[offsets[-1] :] == (
            [] if offsets[-1].bit_count() == 1 else [9] * (100 - offsets[-1])
        )
        for piece, start, end in zip(pieces, offsets, offsets[1:]):
            indexed_tokens = enumerate(ids[start:end], piece["start"])
            packed_tokens.update(
                (piece["doc_id"], piece["doc_tokens"], *item) for item in indexed_tokens
            )

    encoded = [(doc_id, [*library_ids(text), 0]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *item) for doc_id, ids in encoded for item in enumerate(ids)
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert sum(sequence["n_tokens"] < 96 for sequence in sequences) <= 1


def test_power_of_two_length_sequence_is_not_padded(spark, tokenizer_path):
    (sequence,) = collect_rows(
        pack_documents(documents(spark, [(1, "one two three")], 1), tokenizer_path)
    )
    assert (sequence["n_tokens"], len(sequence["token_ids"])) == (4, 16)


def test_packs_all_sample_tokens_with_low_padding_overhead(
    spark, small_dir, small_corpus, library_ids
):
    pieces = collect_rows(queries.packed_pieces(spark, small_dir))
    ids = {
        doc_id: np.array([*library_ids(text), 0], "<u4")
        for doc_id, text in small_corpus
    }
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
    total_tokens = sum(piece["length"] for piece in pieces)
    assert total_tokens == sum(map(len, ids.values()))
    assert total_tokens > 0.985 * 1024 * len({piece["sequence_id"] for piece in pieces})
