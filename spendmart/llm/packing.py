"""Pack tokenized documents into training sequences with online bounded-space bin packing (Csirik and Johnson, 2001).

Each task keeps a fixed number of windows open and assigns each document to the best-fit window. If no window has
enough capacity, the fullest is emitted and a new one can be opened. Documents are packed within their input partition:
only windows still open at the end of a task are shuffled, then merged in rounds with progressively fewer tasks.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendmart.llm.tasks import select_id_and_text, split_batches
from spendmart.llm.tokenizer import broadcast_encoder
from spendmart.operators.frames import union_all
from spendmart.storage.scratch import materialize

_ID_BYTES = 4
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "token_ids": pa.binary(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(_PIECE_TYPE),
        "is_open": pa.bool_(),
    }
)
_SEQUENCES_PER_BATCH = 512
_REMAINING_CAPACITY_KEY = attrgetter("room")


@dataclass(frozen=True)
class Packing:
    """Sequence format and tuning parameters for packing.

    A document that fits in one sequence is split only to fill a window that would otherwise be emitted with more than
    ``max_padding`` unused positions; set it to ``sequence_length`` to never split such documents. Each merge task
    processes the open windows of about ``merge_fan_in`` upstream tasks.
    """

    sequence_length: int = 1024
    open_windows: int = 128
    max_padding: int = 16
    merge_fan_in: int = 64
    end_id: int = 0
    pad_id: int = 0

    def __post_init__(self):
        if (
            min(self.sequence_length, self.open_windows) < 1
            or self.merge_fan_in < 2
            or self.max_padding < 0
        ):
            raise ValueError(
                "Packing needs a positive length, an open window, and a fan-in of two at least."
            )


class Piece(NamedTuple):
    """A contiguous span of token ``ids`` at position ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> "Window":
        # Copy the IDs: a view would keep the whole batch's token array in memory while the window is open.
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)
        return self


class OpenWindows:
    """Best-fit packer that keeps one task's open ``windows`` sorted by ascending remaining capacity."""

    def __init__(self, packing: Packing):
        self._packing = packing
        self.windows: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Pack ``piece``, splitting it if needed, and yield any windows closed as a result."""
        sequence_length = self._packing.sequence_length
        while len(piece.ids) >= sequence_length:
            full_piece, piece = piece.cut(sequence_length)
            yield Window(sequence_length).add(full_piece)
        if not len(piece.ids):
            return

        if len(self.windows) == self._packing.open_windows and self.windows[
            -1
        ].room < len(piece.ids):
            fullest_window = self.windows.pop(0)
            if fullest_window.room > self._packing.max_padding:
                head, piece = piece.cut(fullest_window.room)
                fullest_window.add(head)
            yield fullest_window

        best_fit_index = bisect_left(
            self.windows, len(piece.ids), key=_REMAINING_CAPACITY_KEY
        )
        window = (
            self.windows.pop(best_fit_index)
            if best_fit_index < len(self.windows)
            else Window(sequence_length)
        )
        if window.add(piece).room:
            insort(self.windows, window, key=_REMAINING_CAPACITY_KEY)
        else:
            yield window

    def close(self) -> Iterator[Window]:
        """Flush all windows, filling any that would exceed ``max_padding`` with tokens from the emptiest window."""
        while self.windows:
            window = self.windows.pop(0)
            while self.windows and window.room > self._packing.max_padding:
                emptiest_window = self.windows[-1]
                head, tail = emptiest_window.pieces.pop().cut(window.room)
                window.add(head)
                emptiest_window.room += len(head.ids)
                if len(tail.ids):
                    emptiest_window.pieces.append(tail)
                if not emptiest_window.pieces:
                    self.windows.pop()
            yield window


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    packing: Packing = Packing(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each document, and pack every token into a sequence exactly once.

    Returns a unique ``sequence_id``, ``token_ids`` as little-endian 32-bit bytes, ``n_tokens`` excluding padding, and
    the ordered ``pieces``: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, and ``offset`` in the
    sequence. A sequence is padded to ``sequence_length`` unless its length is a power of two, in which case it can be
    batched without padding.

    An empty text produces only ``end_id``, and a long text spans as many sequences as needed. Which documents share a
    sequence depends on how ``docs`` is partitioned.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, packing.end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            _documents_to_pieces(batch["doc_id"], *get_encoder().encode(batch["text"]))
            for batch in split_batches(batches)
        )
        return _pack_pieces(chain.from_iterable(pieces), packing, is_last_round=False)

    round_dfs = [
        _materialize_sequences(
            select_id_and_text(docs, id_column, text_column).mapInArrow(
                pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
            ),
            0,
        )
    ]
    while open_count := round_dfs[-1].where("is_open").count():
        num_partitions = math.ceil(
            open_count / (packing.merge_fan_in * packing.open_windows)
        )
        round_dfs.append(
            _materialize_sequences(
                _merge_open_windows(
                    round_dfs[-1].where("is_open"), num_partitions, packing
                ),
                len(round_dfs),
            )
        )
    return (
        union_all(round_dfs)
        .where("NOT is_open")
        .select("sequence_id", "token_ids", "n_tokens", "pieces")
    )


def _merge_open_windows(
    open_windows_df: DataFrame, num_partitions: int, packing: Packing
) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_pieces(
            _unpack_sequences(batches), packing, is_last_round=num_partitions == 1
        )

    sorted_df = open_windows_df.repartition(
        num_partitions, "sequence_id"
    ).sortWithinPartitions(F.desc("n_tokens"), "sequence_id")
    return sorted_df.mapInArrow(merge_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def _materialize_sequences(sequences_df: DataFrame, round_number: int) -> DataFrame:
    """Assign sequence IDs and materialize, so texts are tokenized once and task retries cannot change packing or IDs.

    Open windows are written at the end of each file. Small pages let the next round read them without a full scan.
    """
    with_ids_df = sequences_df.withColumn(
        "sequence_id", F.monotonically_increasing_id() + (round_number << 57)
    )
    return materialize(with_ids_df, page_rows=_SEQUENCES_PER_BATCH)


def _documents_to_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> Iterator[Piece]:
    for doc_id, doc_token_ids in zip(
        doc_ids.to_pylist(), np.split(token_ids, offsets[1:-1]), strict=True
    ):
        yield Piece(doc_id, 0, len(doc_token_ids), doc_token_ids)


def _unpack_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    for sequence in chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "token_ids")
    ):
        token_ids = np.frombuffer(sequence["token_ids"], "<u4")
        for piece in sequence["pieces"]:
            yield Piece(
                piece["doc_id"],
                piece["start"],
                piece["doc_tokens"],
                token_ids[piece["offset"] :][: piece["length"]],
            )


def _pack_pieces(
    pieces: Iterable[Piece], packing: Packing, is_last_round: bool
) -> Iterator[pa.RecordBatch]:
    def windows_to_batches(
        windows: Iterable[Window], is_open: bool
    ) -> Iterator[pa.RecordBatch]:
        for window_batch in batched(windows, _SEQUENCES_PER_BATCH):
            rows = [
                _build_sequence(window, packing) | {"is_open": is_open}
                for window in window_batch
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    packer = OpenWindows(packing)
    yield from windows_to_batches(
        chain.from_iterable(map(packer.place, pieces)), is_open=False
    )
    yield from windows_to_batches(
        packer.close() if is_last_round else packer.windows, is_open=not is_last_round
    )


def _build_sequence(window: Window, packing: Packing) -> dict:
    pieces, n_tokens = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    padding = packing.pad_id.to_bytes(_ID_BYTES, "little") * (
        0 if n_tokens.bit_count() == 1 else window.room
    )
    token_ids = b"".join([*(piece.ids for piece in window.pieces), padding])
    return {"token_ids": token_ids, "n_tokens": n_tokens, "pieces": pieces}
