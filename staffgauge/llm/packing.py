"""Packing of token ids into training sequences of a fixed length.

Each partition keeps a fixed number of windows open.  A document's ids go into
the window that they fill best; where none has room, the fullest window is
filled to the brim with a part of them and closed.  At the end of a partition
the open windows are merged, and what is left is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgauge.llm.text import text_slices
from staffgauge.llm.tokens import PieceTokenizer

COLUMNS = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
#: A piece of a document: doc_id, start, ids, doc_tokens.
Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """Places pieces and hands out the finished rows of one partition."""

    def __init__(self, length: int, windows: int, first_id: int):
        self.length, self.windows, self.next_id = length, windows, first_id
        self.open: list[list[Piece]] = []
        self.room: list[int] = []
        self.rows: list[tuple] = []

    def close(self, pieces: list[Piece]) -> None:
        """Give a finished sequence its id and its pieces their places."""
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append(
                (doc_id, start, len(ids), doc_tokens, self.next_id, offset, ids.tobytes())
            )
            offset += len(ids)
        self.next_id += 1

    def place(self, piece: Piece) -> None:
        doc_id, start, ids, doc_tokens = piece
        while len(ids) >= self.length:
            self.close([(doc_id, start, ids[: self.length], doc_tokens)])
            start, ids = start + self.length, ids[self.length :]
        while len(ids):
            best = min((r, i) for i, r in enumerate([*self.room, self.length]) if r >= len(ids))[1]
            if best == len(self.open) == self.windows:
                best = self.room.index(min(self.room))  # the fullest
            elif best == len(self.open):
                self.open.append([])
                self.room.append(self.length)
            n = min(len(ids), self.room[best])
            self.open[best].append((doc_id, start, ids[:n], doc_tokens))
            self.room[best] -= n
            start, ids = start + n, ids[n:]
            if not self.room[best]:
                self.close(self.open.pop(best))
                self.room.pop(best)

    def finish(self) -> None:
        """Merge the open windows; the last, partly filled one becomes powers of two."""
        left = [piece for window in self.open for piece in window]
        total = sum(len(piece[2]) for piece in left)
        self.open, self.room = [], []
        while total:
            size = min(self.length, 1 << (total.bit_length() - 1))
            total -= size
            sequence = []
            while size:
                doc_id, start, ids, doc_tokens = left.pop(0)
                sequence.append((doc_id, start, ids[:size], doc_tokens))
                if len(ids) > size:
                    left.insert(0, (doc_id, start + size, ids[size:], doc_tokens))
                size -= min(size, len(ids))
            self.close(sequence)

    def batch(self) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * 7
        out = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
        self.rows = []
        return pa.RecordBatch.from_arrays(out, [x.split()[0] for x in COLUMNS.split(", ")])


def _packing(tokenizer: str, end_id: int, length: int, windows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceTokenizer.of(tokenizer)
        packer = Packer(length, windows, TaskContext.get().partitionId() << 33)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row, text, offsets in text_slices(batch.column("text")):
                ids, bounds = codec.encode(text, offsets)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = (bounds + np.arange(len(bounds))).tolist()
                for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    packer.place((doc_ids[row + i], 0, ids[a:b], b - a))
                yield packer.batch()
        packer.finish()
        yield packer.batch()

    return pack


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = 4096, windows: int = 64
) -> DataFrame:
    """Pack the ids of all whole texts into sequences of at most ``length`` ids.

    One row for each piece of a document: where it starts in its document, how long it
    is, its sequence and place there, and its ``ids`` as little-endian 32-bit integers.
    Every id lies in exactly one piece.  Only ``doc_id`` and ``text`` are read.  Each
    row of ``docs`` is packed, so repeated rows appear as often as they come, and a
    null or empty text is ``end_id`` alone.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _packing(tokenizer, end_id, length, windows), COLUMNS
    )


def packing_digest(packed: DataFrame) -> DataFrame:
    """The packed pieces with a checksum in place of their ids."""
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def run_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return packing_digest(pack_documents(docs, "word_bpe_49k.json"))
