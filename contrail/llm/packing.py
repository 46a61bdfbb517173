"""Packing tokenised documents into training sequences of a fixed length.

Sum-of-squares packing keeps, for every fill level, the number of partially filled windows
at that level, and places each document where the sum of the squared numbers grows least.
That keeps windows of many different levels open, so a fitting gap is likely for whatever
comes next. Each task packs its own documents as they stream by: nothing is shuffled, and
only the open windows are held in memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from contrail.llm.texts import id_and_text
from contrail.llm.tokens import encoder

# A piece is (document number in the task, start in the document, token ids as bytes).
Piece = tuple[int, int, bytes]
TOKEN_BYTES = 4
# Windows held open by a task; beyond that they are joined and cut into full ones.
MAX_OPEN_WINDOWS = 2048


class SumOfSquaresPacker:
    """Online packing of pieces into windows of ``capacity`` tokens.

    Levels are ``step`` tokens wide. A window is closed once less than ``step`` tokens are
    free, so at most ``step - 1`` of its tokens are padding.
    """

    def __init__(self, capacity: int = 4096, step: int = 16):
        self.capacity, self.step = capacity, step
        self.levels = capacity // step
        self.number = np.zeros(self.levels + 1, np.int64)  # open windows at each level
        self.open: list[list[tuple[int, list[Piece]]]] = [[] for _ in range(self.levels)]
        self.next_fill = np.zeros(self.levels, np.int64)  # tokens of each level's window that is used next

    def _level(self, fill: int) -> int:
        return -(-fill // self.step)  # counts a started level as used

    def place(self, piece: Piece) -> list[Piece] | None:
        """Puts a piece of at most ``capacity`` tokens into a window; returns the window if that fills it."""
        size = len(piece[2]) // TOKEN_BYTES
        best = self.best_level(size)
        fill, pieces = self.open[best].pop() if best else (0, [])
        self._count(best, -1)
        fill, pieces = fill + size, [*pieces, piece]
        level = self._level(fill)
        if level >= self.levels:
            return pieces
        self._keep(level, fill, pieces)
        return None

    def best_level(self, size: int) -> int:
        """The level whose window a piece of ``size`` tokens should go to; 0 means a new window.

        It is the one after which the sum of the squared numbers is smallest; of equal ones the
        fullest.
        """
        levels, number = np.arange(self.levels), self.number[:-1]
        after = -(-(self.next_fill + size) // self.step)
        target = number[np.minimum(after, self.levels - 1)]
        # (t + 1)^2 - t^2 for the level reached, unless the window gets full, and (n - 1)^2 - n^2 for the one left.
        growth = np.where(after < self.levels, 2 * target + 1, 0) + np.where(levels > 0, 1 - 2 * number, 0)
        growth[after == levels] = 0
        growth[(self.next_fill + size > self.capacity) | (levels > 0) & (number == 0)] = np.iinfo(np.int64).max
        return self.levels - 1 - int(growth[::-1].argmin())

    def _keep(self, level: int, fill: int, pieces: list[Piece]) -> None:
        self.open[level].append((fill, pieces))
        self._count(level, 1)

    def _count(self, level: int, more: int) -> None:
        if level:
            self.number[level] += more
            self.next_fill[level] = self.open[level][-1][0] if self.open[level] else 0

    def close(self, keep_rest: bool = False) -> Iterator[list[Piece]]:
        """The open windows, joined and cut into full ones.

        The tokens after the last full window become windows of falling powers of two, or with
        ``keep_rest`` the one window that stays open.
        """
        left = [p for level in reversed(self.open) for _, pieces in level for p in pieces]
        tokens = sum(len(p[2]) for p in left) // TOKEN_BYTES
        self.__init__(self.capacity, self.step)
        window: list[Piece] = []
        room = goal = self._next(tokens)
        while left:
            if keep_rest and self._level(tokens) < self.levels:
                self._keep(self._level(tokens), tokens, left[::-1])
                return
            number, start, ids = left.pop()
            part, ids = ids[:room * TOKEN_BYTES], ids[room * TOKEN_BYTES:]
            size = len(part) // TOKEN_BYTES
            window.append((number, start, part))
            room -= size
            if ids:
                left.append((number, start + size, ids))
            if not room:
                yield window
                tokens -= goal
                window, room = [], self._next(tokens)
                goal = room

    def _next(self, tokens: int) -> int:
        return min(self.capacity, 1 << max(0, tokens.bit_length() - 1))


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Every document's tokens, laid into sequences of at most ``capacity`` tokens.

    A document is the ids of its text followed by ``end_id``; a null or empty text is that id
    alone. Documents longer than a sequence are cut into full sequences and a rest. Returns one
    row for each piece: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset).
    ``sequence_id`` is unique but not gapless; ``offset`` counts from 0 without gaps. A sequence
    shorter than ``capacity`` needs padding unless its length is a power of two; ``capacity`` is
    a power of two, and the last sequences of a task shrink by powers of two instead of being
    padded. The tokenizer file must be readable at ``tokenizer_path`` on every executor.
    """
    source = id_and_text(docs)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        packer = SumOfSquaresPacker(capacity)
        first = TaskContext.get().partitionId() << 40
        sequence = 0
        waiting: dict[int, list] = {}  # documents with pieces in open windows: id, tokens, tokens not yet laid
        seen = 0
        rows: list[tuple] = []

        def lay(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for number, start, ids in window:
                n = len(ids) // TOKEN_BYTES
                doc = waiting[number]
                rows.append((doc[0], start, n, zlib.crc32(ids), doc[1], first + sequence, offset))
                offset += n
                doc[2] -= n
                if not doc[2]:
                    del waiting[number]
            sequence += 1

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*found), [id_type, *[pa.int64()] * 6])]
            return pa.RecordBatch.from_arrays(columns, names=names)

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                waiting[seen] = [doc_id, len(ids) // TOKEN_BYTES, len(ids) // TOKEN_BYTES]
                for a in range(0, len(ids), capacity * TOKEN_BYTES):
                    full = packer.place((seen, a // TOKEN_BYTES, ids[a:a + capacity * TOKEN_BYTES]))
                    if full:
                        lay(full)
                seen += 1
                if packer.number.sum() > MAX_OPEN_WINDOWS:
                    for window in packer.close(keep_rest=True):
                        lay(window)
            if rows:
                yield batch_of(rows)
                rows.clear()
        for window in packer.close():
            lay(window)
        if rows:
            yield batch_of(rows)

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(packed, f"doc_id {id_type}, " + ", ".join(f"{x} long" for x in names[1:]))
