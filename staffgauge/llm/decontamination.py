"""Finding passages of benchmark items in training documents.

Every task cuts its documents into shards and builds an FM-index of each.  A
shard's index holds the words that the benchmark uses; a run of them shorter
than the shortest phrase cannot hold one and is left out.  All phrases are then
searched at once, and their occurrences are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgauge.llm.suffixes import FMIndex
from staffgauge.llm.text import ALPHANUMERIC, gather, span_hashes, text_slices, word_spans

COLUMNS = (
    "doc_id long, n_words long, n_hit long, items array<string>,"
    " spans array<struct<start: int, end: int>>"
)
#: Between two runs of indexed words.
GAP = 1


@dataclass(frozen=True)
class Phrases:
    """The distinct phrases of a benchmark and the items that hold them.

    A phrase is a row of word numbers, end-aligned; numbers start after ``GAP``.
    """

    words: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    items: np.ndarray


def benchmark_phrases(benchmark: DataFrame, length: int = 13, max_bytes: int = 64 << 20) -> Phrases:
    """Every ``length`` consecutive words of each item, or all words of a shorter one.

    Null and empty items, and null ids, are left out.  A benchmark is a fixed test set
    that each task keeps in memory; one of more than ``max_bytes`` is refused, and can
    be searched in parts.
    """
    kept = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna()
    size = kept.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of {max_bytes}")
    got = kept.distinct().orderBy("item", "text").toPandas()
    windows: dict[tuple[int, ...], set[str]] = {}
    for _, text, offsets in text_slices(pa.array(got["text"], pa.string()), 1 << 62):
        starts, ends, rows = word_spans(text, offsets, ALPHANUMERIC)
        keys = span_hashes(text, starts, ends).tolist()
        for item, a, b in zip(got["item"], rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            for i in range(a, max(a + (b > a), b - length + 1)):
                windows.setdefault(tuple(keys[i : min(i + length, b)]), set()).add(item)
    words = np.unique(np.array([k for x in windows for k in x], np.uint64))
    rows = np.zeros((len(windows), length), np.int64)
    for row, window in zip(rows, windows, strict=True):
        row[length - len(window) :] = np.searchsorted(words, np.array(window, np.uint64)) + GAP + 1
    counts = np.array([len(x) for x in windows.values()], np.int64)
    return Phrases(
        words,
        rows,
        np.array([len(x) for x in windows], np.int64),
        np.concatenate([[0], np.cumsum(counts)]),
        np.array([i for x in windows.values() for i in sorted(x)], object),
    )


class Shard:
    """Documents gathered for one index: word counts, and the runs that may hold a phrase."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.least = int(phrases.lengths.min()) if len(phrases.lengths) else 1 << 30
        self.ids: list[pa.Array] = []
        self.n_words: list[np.ndarray] = []
        self.runs: list[tuple[np.ndarray, ...]] = []
        self.n_docs = self.size = 0

    def add(self, doc_ids: pa.Array, text: np.ndarray, offsets: np.ndarray) -> None:
        starts, ends, rows = word_spans(text, offsets, ALPHANUMERIC)
        self.ids.append(doc_ids)
        self.n_words.append(np.diff(rows))
        known = self.phrases.words
        if len(known) and len(starts):
            keys = span_hashes(text, starts, ends)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            found = np.zeros(len(keys) + 2, bool)
            found[1:-1] = known[at] == keys
            docs = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
            edge = np.flatnonzero(found[1:] != found[:-1])
            first, last = edge[::2], edge[1::2]
            new = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(keys))]
            split = np.unique(new[found[new] & found[new + 1]])  # runs end with their document
            first, last = np.sort(np.append(first, split)), np.sort(np.append(last, split))
            long = last - first >= self.least
            first, counts = first[long], (last - first)[long]
            word = gather(first, counts + 1)[: int((counts + 1).sum())]
            gap = np.cumsum(counts + 1) - 1
            word[gap] -= 1
            symbol = at[word] + GAP + 1
            symbol[gap] = GAP
            begin = starts[word] - offsets[docs[word]]
            self.runs.append((symbol, docs[word] + self.n_docs, begin, begin + (ends - starts)[word]))
            self.size += len(symbol)
        self.n_docs += len(offsets) - 1

    def result(self) -> pa.RecordBatch:
        """Search all phrases; one row for each document."""
        hit, spans = np.zeros(self.n_docs, np.int64), [[] for _ in range(self.n_docs)]
        items: list[list[str]] = [[] for _ in range(self.n_docs)]
        if self.size:
            symbol, doc, begin, end = (np.concatenate(x) for x in zip(*self.runs, strict=True))
            index = FMIndex(symbol)
            low, high = index.search(self.phrases.rows, self.phrases.lengths)
            phrase = np.repeat(np.arange(len(low)), high - low)
            place = index.locate(gather(low, high - low))
            edges = np.zeros(len(symbol) + 1, np.int64)
            np.add.at(edges, place, 1)
            np.add.at(edges, place + self.phrases.lengths[phrase], -1)
            inside = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
            hit = np.bincount(doc[inside[1:-1]], minlength=self.n_docs)
            edge = np.flatnonzero(inside[1:] != inside[:-1])
            for a, b in zip(edge[::2].tolist(), (edge[1::2] - 1).tolist(), strict=True):
                spans[doc[a]].append({"start": int(begin[a]), "end": int(end[b])})
            counts = np.diff(self.phrases.first_item)[phrase]
            held = gather(self.phrases.first_item[phrase], counts)
            names, number = np.unique(self.phrases.items, return_inverse=True)
            pairs = np.unique(np.repeat(doc[place], counts) * len(names) + number[held])
            for d, i in zip((pairs // len(names)).tolist(), (pairs % len(names)).tolist(), strict=True):
                items[d].append(names[i])
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays(self.ids),
                pa.array(np.concatenate(self.n_words)),
                pa.array(hit),
                pa.array(items, pa.list_(pa.string())),
                pa.array(spans, pa.list_(span)),
            ],
            ["doc_id", "n_words", "n_hit", "items", "spans"],
        )


def find_phrases(docs: DataFrame, phrases: Phrases, shard_words: int = 500_000) -> DataFrame:
    """Benchmark phrases in each whole text, one row for each row of ``docs``.

    ``n_hit`` of ``n_words`` words lie inside an occurrence of a phrase of ``items``;
    ``spans`` are the merged occurrences in bytes of the UTF-8 text.  A shard is searched
    when ``shard_words`` words are indexed.  A null text has no words.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(phrases)
        for batch in batches:
            for row, text, offsets in text_slices(batch.column("text")):
                shard.add(batch.column("doc_id").slice(row, len(offsets) - 1), text, offsets)
                if shard.size >= shard_words or shard.n_docs >= shard_words:
                    yield shard.result()
                    shard = Shard(phrases)
        if shard.n_docs:
            yield shard.result()

    return docs.select("doc_id", "text").mapInArrow(find, COLUMNS)


def contaminated(n_hit, n_words):
    """Whether at least a twentieth of a document's words come from the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, all columns unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = Shard(phrases)
            for row, text, offsets in text_slices(batch.column("text")):
                shard.add(batch.column("text").slice(row, len(offsets) - 1), text, offsets)
            if shard.n_docs:
                found = shard.result()
                hit, words = (found.column(x).to_numpy() for x in ("n_hit", "n_words"))
                yield batch.filter(pa.array(~contaminated(hit, words)))

    return docs.mapInArrow(keep, docs.schema)


def decontamination_digest(found: DataFrame) -> DataFrame:
    """Counts for each document, a checksum of the items found in it, and the verdict."""
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def run_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in all documents, by phrases of 13 words."""
    phrases = benchmark_phrases(spark.read.parquet(f"{tables}/benchmark.parquet"))
    return decontamination_digest(
        find_phrases(spark.read.parquet(f"{tables}/documents.parquet"), phrases)
    )
