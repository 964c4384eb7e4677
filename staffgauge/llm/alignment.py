"""Which tokens of two tokenizers stand for the same stretch of text.

Both token sequences of a text are known by the byte offsets where their tokens end.  From
any place where both end, the two sequences mostly go on one to one, at a fixed shift
between their indexes.  Such stretches are jumped by comparing ever longer runs of ends at
that shift.  Where they differ, tokens are followed one by one until both end together again,
which gives the next shift.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffgauge.functions.joins import bounded_broadcast
from staffgauge.llm.tally import Tally
from staffgauge.llm.text import byte_table, gather, text_slices
from staffgauge.llm.tokens import PieceTokenizer, tokenizer_path
from staffgauge.sources.stages import StageStore

#: Distinct pairs of token ids that are sent to every task; more are joined.
BROADCAST_PAIRS = 4_000_000
DOCS, PAIRS = 0, 1
#: Bits of the second id in a pair.
_HALF = 20
_VISIBLE = byte_table(bytes(range(0x21, 0x7F)))
_DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
ALIGNED = "kind int, key long, n long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


class SpacedPieces:
    """A sentencepiece model for texts that begin with a space, which the model itself puts first."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.space = self.model.piece_to_id("▁")

    def get_vocab(self) -> dict[str, int]:
        return {self.model.id_to_piece(i): i for i in range(self.model.get_piece_size())}

    def encode_batch_fast(self, texts: list[str], add_special_tokens: bool) -> list[SimpleNamespace]:
        encoded = self.model.encode([x[1:] for x in texts], num_threads=1)
        return [SimpleNamespace(ids=ids or [self.space]) for ids in encoded]


def _byte_characters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(other)}


class Vocabulary(PieceTokenizer):
    """Token ids of texts, and the bytes and digits of each token.

    Takes a byte-level vocabulary of the tokenizers library, whose special tokens
    are plain text here, or a sentencepiece model.
    """

    _opened: dict[str, Vocabulary] = {}

    def __init__(self, name: str) -> None:
        path = name if os.path.isabs(name) else tokenizer_path(name)
        if name.endswith(".model"):
            self.library, self.keep = SpacedPieces(path), 1_500_000
            self._forget()
            entries = {i: self._piece_bytes(x) for x, i in self.library.get_vocab().items()}
        else:
            super().__init__(path)
            self.library.encode_special_tokens = True
            byte_of = _byte_characters()
            entries = {i: bytes(byte_of.get(c, 0) for c in x) for x, i in self.library.get_vocab().items()}
        ordered = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.sizes = np.array([len(x) for x in ordered])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)
        # Each id in decimal with room for a mark after it.
        digits = [b"%d," % i for i in range(len(ordered))]
        self.digit_sizes = np.array([len(x) for x in digits])
        self.digit_begins = np.cumsum(self.digit_sizes) - self.digit_sizes
        self.digits = np.frombuffer(b"".join(digits), np.uint8)

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    @classmethod
    def named(cls, name: str) -> Vocabulary:
        """This worker's copy of a vocabulary file."""
        if name not in cls._opened:
            cls._opened[name] = cls(name)
        return cls._opened[name]

    def encode_words(self, text: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and each row's offset in it."""
        numbers = self.numbers(text, starts, np.append(starts[1:], len(text)))
        counts = self.firsts[numbers + 1] - self.firsts[numbers]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[gather(self.firsts[numbers], counts)], bounds[rows]

    def spells(self, ids: np.ndarray, bounds: np.ndarray, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each row, whether its tokens' bytes joined are its text."""
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[bounds]
        same = np.diff(ends) == np.diff(offsets)
        joined = self.bytes[gather(self.begins[ids], self.sizes[ids])]
        for row in np.flatnonzero(same).tolist() if len(joined) != len(text) or (joined != text).any() else []:
            same[row] = np.array_equal(joined[ends[row] : ends[row + 1]], text[offsets[row] : offsets[row + 1]])
        return same


def align(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Where two lists of ascending ends that close with the same end do not go on one to one.

    Returns the groups of tokens that only end together as their first and last index
    in ``a``, then the same in ``b``.
    """
    first_a, last_a, first_b, last_b = [], [], [], []
    i, shift, count = 0, 0, len(a)
    while i < count:
        step = 1
        while i < count and a[i : i + step] == b[i + shift : i + shift + step]:
            i += step
            step *= 2
        while step > 1:
            step //= 2
            if a[i : i + step] == b[i + shift : i + shift + step]:
                i += step
        if i >= count:
            break
        j = i + shift
        first_a.append(i)
        first_b.append(j)
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        last_a.append(i)
        last_b.append(j)
        i += 1
        shift = j + 1 - i
    return first_a, last_a, first_b, last_b


def _group_ends(count: int, first: list[int], last: list[int]) -> np.ndarray:
    """For each token, whether a group ends with it."""
    ends, first = np.ones(count, bool), np.array(first, np.int64)
    ends[gather(first, np.array(last, np.int64) - first)] = False
    return ends


def _group_texts(side_a, side_b, docs: int) -> list[str]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``.  A side: vocabulary, ids, ends of groups, document of each id."""
    parts, orders, marks, owners, before = [], [], [], [], 0
    for (vocabulary, ids, ends, owner), mark in ((side_a, b"|"), (side_b, b";")):
        parts.append((vocabulary.digit_begins[ids] + before, vocabulary.digit_sizes[ids]))
        orders.append(2 * (np.cumsum(ends) - ends) + (mark == b";"))
        marks.append(np.where(ends, mark[0], ord(",")))
        owners.append(owner)
        before += len(vocabulary.digits)
    order = np.argsort(np.concatenate(orders), kind="stable")
    begins, sizes = (np.concatenate(x)[order] for x in zip(*parts, strict=True))
    text = np.concatenate([side_a[0].digits, side_b[0].digits])[gather(begins, sizes)]
    ends = np.cumsum(sizes)
    text[ends - 1] = np.concatenate(marks)[order]
    owner = np.concatenate(owners)[order]
    bounds = np.concatenate([[0], ends])[np.searchsorted(owner, np.arange(docs + 1))].tolist()
    raw = text.tobytes()
    return [hashlib.sha256(raw[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(bounds[:-1], bounds[1:], strict=True)]


def _align_texts(name_a: str, name_b: str):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, counts = Vocabulary.named(name_a), Vocabulary.named(name_b), Tally()
        for batch in batches:
            filled = pc.fill_null(batch.column("text"), "")
            empty = pc.equal(pc.binary_length(filled), 0).to_numpy(zero_copy_only=False)
            spaced = pc.binary_join_element_wise(pa.scalar("", filled.type), filled, pa.scalar(" ", filled.type))
            for row, text, offsets in text_slices(spaced):
                docs = len(offsets) - 1
                cut = np.zeros(len(text), bool)
                cut[1:] = (text[1:] == 0x20) & _VISIBLE[text[:-1]]
                cut[offsets[:-1]] = True
                starts = np.flatnonzero(cut)
                rows = np.searchsorted(starts, offsets)
                sides, sound = [], ~empty[row : row + docs]
                for vocabulary in (first, second):
                    ids, bounds = vocabulary.encode_words(text, starts, rows)
                    sound &= vocabulary.spells(ids, bounds, text, offsets)
                    sides.append((vocabulary, ids, bounds))
                tokens = []
                for vocabulary, ids, bounds in sides:
                    size = np.diff(bounds)
                    owner = np.repeat(np.arange(docs), size)
                    ids = ids[sound[owner]]
                    tokens.append((vocabulary, ids, np.cumsum(vocabulary.sizes[ids]), owner[sound[owner]]))
                (_, ids_a, ends_a, owner_a), (_, ids_b, ends_b, owner_b) = tokens
                first_a, last_a, first_b, last_b = align(ends_a.tolist(), ends_b.tolist())
                closes_a = _group_ends(len(ids_a), first_a, last_a)
                closes_b = _group_ends(len(ids_b), first_b, last_b)
                hashes = _group_texts((first, ids_a, closes_a, owner_a), (second, ids_b, closes_b, owner_b), docs)
                # Tokens of a group overlap between any two neighbouring ends of either side.
                group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
                inner = np.flatnonzero(~closes_b)
                order = np.argsort(np.concatenate([ends_a, ends_b[inner]]), kind="stable")
                from_a = order < len(ids_a)
                at_a = np.minimum(np.cumsum(from_a) - from_a, len(ids_a) - 1)
                from_b = ~from_a | closes_a[np.minimum(order, len(ids_a) - 1)]
                at_b = np.cumsum(from_b) - from_b
                keys = (ids_a[at_a].astype(np.int64) << _HALF) + ids_b[at_b]
                owner = owner_a[at_a]
                held = (owner.astype(np.int64) << 2 * _HALF) + keys
                held, times = np.unique(held, return_counts=True)
                pairs, own = held & ((1 << 2 * _HALF) - 1), np.searchsorted(held >> 2 * _HALF, np.arange(docs + 1))
                distinct, documents = np.unique(pairs, return_counts=True)
                counts.add(distinct.view(np.uint64), documents)
                per = [np.bincount(x, weights, docs).astype(np.int64) for x, weights in ((owner_a, None), (owner_b, None), (owner_a, closes_a), (owner, None))]
                ends = pa.array(own.astype(np.int32))
                columns = [
                    pa.array(np.full(docs, DOCS, np.int32)), pa.nulls(docs, pa.int64()), pa.nulls(docs, pa.int64()),
                    batch.column("doc_id").slice(row, docs), *map(pa.array, per), pa.array(hashes, pa.string()),
                    pa.ListArray.from_arrays(ends, pa.array(pairs)), pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)
        for part in counts.batches(PAIRS):
            none = [pa.nulls(len(part), x) for x in (*[pa.int64()] * 5, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*part.columns, *none], names)

    names = ["kind", "key", "n", *_DOCUMENT, "pairs", "times"]
    return aligned


def align_tokens(docs: DataFrame, vocabulary_a: str, vocabulary_b: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How the tokens of two vocabularies match in each text, and how usual each match is.

    Reads ``doc_id`` and ``text`` of ``docs`` and returns a row for each of its rows.  The first
    vocabulary is a byte-level one of the tokenizers library, the second a sentencepiece model;
    both see the text after one space.  ``n_a`` and ``n_b`` are the numbers of tokens, ``n_groups`` of
    the smallest groups that both end together, ``n_links`` of pairs of overlapping tokens.
    ``groups_sha256`` is the digest of all groups, written ``a1,a2|b1;a3|b2,b3``.  The count of a
    pair of ids is the number of documents where such tokens overlap: ``n_best`` links have the
    highest count of their first id, and ``count_sum`` adds up the counts of all links.  A text
    that is null or empty, or that one of the vocabularies cannot give back byte by byte, has no tokens.
    """
    texts = docs.select("doc_id", "text").mapInArrow(_align_texts(vocabulary_a, vocabulary_b), ALIGNED)
    aligned = StageStore(docs.sparkSession).write(texts, "aligned_texts")
    counts = aligned.where(F.col("kind") == PAIRS).groupBy("key").agg(F.sum("n").alias("documents"))
    of_first = Window.partitionBy(F.shiftright("key", _HALF))
    counts = bounded_broadcast(counts.withColumn("most", F.max("documents").over(of_first)), broadcast_pairs)
    # Rows are numbered within one read only, to add up the links of each again.
    rows = aligned.where(F.col("kind") == DOCS).withColumn("row", F.monotonically_increasing_id())
    links = rows.select("row", *_DOCUMENT, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", *_DOCUMENT, F.col("link.pairs").alias("key"), "link.times").join(counts, "key", "left")
    best = F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)
    sums = links.groupBy("row", *_DOCUMENT).agg(
        F.sum(best).alias("n_best"), F.coalesce(F.sum(F.col("times") * F.col("documents")), F.lit(0)).alias("count_sum")
    )
    return sums.select(*_DOCUMENT[:5], "n_best", "count_sum", "groups_sha256")


def run_token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level tokens of all documents against sentencepiece ones."""
    return align_tokens(spark.read.parquet(f"{tables}/documents.parquet"), "byte_bpe_50k.json", "piece_bpe_32k.model")
