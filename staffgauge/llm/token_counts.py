"""Exact token counts at prefixes of a text, from one encoding.

The count of a prefix is that of the prefix one piece shorter plus the piece's
own tokens, and a piece's tokens never depend on its neighbours.  So one pass
answers how many tokens a text has and whether it keeps to a limit.  Where to cut it
is found to the character: only the piece in which the limit falls, which may be a whole
text in scripts without spaces, is encoded again, up to places near the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staffgauge.llm.text import text_slices
from staffgauge.llm.tokens import PieceTokenizer, pieces

COLUMNS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_bytes long"
PREFIXES = ", prefix_bytes array<int>, prefix_tokens array<int>"


def prefix_counts(
    codec: PieceTokenizer, text: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte length and token count of each prefix that ends with a piece, and each row's first."""
    starts, ends, rows = pieces(text, offsets)
    numbers = codec.numbers(text, starts, ends)
    tokens = np.concatenate([[0], np.cumsum(codec.firsts[numbers + 1] - codec.firsts[numbers])])
    counts = np.diff(rows)
    return ends - np.repeat(offsets[:-1], counts), tokens[1:] - np.repeat(tokens[rows[:-1]], counts), rows


def fitting_part(codec: PieceTokenizer, piece: str, room: int) -> tuple[int, int]:
    """Characters and tokens of the longest beginning of ``piece`` that has ``room`` tokens at most.

    Where a token ends, the beginning up to there has just the tokens so far.  A longer one
    can have fewer, when its end makes up a token that the whole piece does not have; the
    search starts as far behind as the longest token reaches.  White space may have no tokens.
    """
    ends = [0, *(x for _, x in codec.library.encode(piece, add_special_tokens=False).offsets)]
    end = min(len(piece), ends[min(room, len(ends) - 1)] + codec.longest)
    while end > 0:
        ends = range(end, max(end - 16, 0), -1)
        parts = codec.library.encode_batch_fast([piece[:x] for x in ends], add_special_tokens=False)
        for size, part in zip(ends, parts, strict=True):
            if len(part.ids) <= room:
                return size, len(part.ids)
        end -= 16
    return 0, 0


def _cut_inside(codec, text, offsets, limit, size, tokens, rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The prefixes with one more for each row that exceeds the limit: the longest that fits."""
    fits = np.concatenate([[0], np.cumsum(tokens <= limit)])
    at = rows[:-1] + fits[rows[1:]] - fits[rows[:-1]]  # the piece in which the limit falls
    places, sizes, counts, more = [], [], [], np.zeros(len(rows), np.int64)
    for row in np.flatnonzero(at < rows[1:]).tolist():
        place, first = int(at[row]), int(offsets[row])
        before, used = (int(size[place - 1]), int(tokens[place - 1])) if place > rows[row] else (0, 0)
        piece = text[first + before : first + int(size[place])].tobytes().decode()
        length, count = fitting_part(codec, piece, limit - used)
        if length:
            places.append(place)
            sizes.append(before + len(piece[:length].encode()))
            counts.append(used + count)
            more[row + 1] = 1
    places = np.array(places, np.int64)
    return np.insert(size, places, sizes), np.insert(tokens, places, counts), rows + np.cumsum(more)


def _counter(tokenizer: str, limit: int, prefixes: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceTokenizer.of(tokenizer)
        for batch in batches:
            for row, text, offsets in text_slices(batch.column("text")):
                size, tokens, rows = prefix_counts(codec, text, offsets)
                size, tokens, rows = _cut_inside(codec, text, offsets, limit, size, tokens, rows)
                size, tokens = np.append(size, 0), np.append(tokens, 0)
                full = np.diff(rows) > 0
                total = np.where(full, tokens[rows[1:] - 1], 0)
                fits = np.concatenate([[0], np.cumsum(tokens[:-1] <= limit)])
                n_fit = fits[rows[1:]] - fits[rows[:-1]]
                columns = [
                    batch.column("doc_id").slice(row, len(full)),
                    pa.array(np.diff(offsets)),
                    pa.array(total),
                    pa.array(total > limit),
                    pa.array(np.where(n_fit > 0, size[rows[:-1] + n_fit - 1], 0)),
                ]
                names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_bytes"]
                if prefixes:
                    at = pa.array(rows.astype(np.int32))
                    columns += [
                        pa.ListArray.from_arrays(at, pa.array(x[:-1].astype(np.int32)))
                        for x in (size, tokens)
                    ]
                    names += ["prefix_bytes", "prefix_tokens"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return count


def token_counts(
    docs: DataFrame, tokenizer: str, limit: int = 2048, prefixes: bool = False
) -> DataFrame:
    """Count the tokens of each whole text, and answer what fits into ``limit`` tokens.

    One row for each row of ``docs``, of which ``doc_id`` and ``text`` are read:
    ``n_bytes`` in UTF-8, ``n_tokens``, ``over_limit`` (more than ``limit``) and
    ``fit_bytes``, the length of the longest prefix of whole characters that keeps to the
    limit.  ``prefixes`` adds the length and exact count of that prefix and of each that
    ends with a piece.  A null text counts as empty: no bytes, no tokens.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _counter(tokenizer, limit, prefixes), COLUMNS + PREFIXES * prefixes
    )


def run_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents against a limit of 2048 tokens."""
    return token_counts(spark.read.parquet(f"{tables}/documents.parquet"), "word_bpe_49k.json")
