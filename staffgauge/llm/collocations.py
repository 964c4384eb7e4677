"""Phrases whose words occur together more often than their parts suggest.

Counts are kept as stripes: each prefix keys an associative counter of the words that
follow it.  Every task fills its own stripes, and stripes of one prefix are merged by adding
them up word by word.  One merged stripe gives the counts of all extensions of its
prefix, the prefix's own count as their total, and the count of its most frequent extension.

A phrase can only be frequent if its words, pairs and triples of words are.  Those are counted first
and kept as a bit for each, so that all other words after a prefix share one entry of its stripe.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffgauge.llm.text import byte_table, mix, span_hashes, spans_as_text, text_slices, word_spans
from staffgauge.llm.text import LOWER
from staffgauge.sources.stages import StageStore

#: Marks that end a piece of text; no phrase goes across one.
_BREAKS = byte_table(b".,;:!?" + bytes(range(0x0A, 0x0E)))
_WORD = ~(_BREAKS | byte_table(b"\x20\x09"))
#: A word that may not begin or continue a frequent phrase, or the end of a piece.
OTHER = 0
#: Bits of a filter of frequent keys: 16 for each key, but never more than 64 MB in all.
#: A filter that is too full lets more rare phrases through to be counted, and changes no result.
FILTER_BITS, MOST_FILTER_BITS = 16, 1 << 29
#: Distinct phrases that a task gathers before it passes them on.
GATHERED = 500_000
#: A prefix's followers are dealt to so many tasks.
SLICES = 4
LONGEST = 5
WORDS = "key long, lang string, word string, n long"
STRIPES = "prefix array<long>, slice int, next array<long>, n array<long>"
ENTRIES = "prefix array<long>, next long, key long, n long"


def _key_column(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _worded(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Slices of texts as words: text, starts, ends, row of each word, key, and whether the next word follows in the same piece.

    A key stands for a word in a language.
    """
    languages = batch.column("lang_key").to_numpy().view(np.uint64)
    for first, text, offsets in text_slices(batch.column("text")):
        starts, ends, rows = word_spans(text, offsets, _WORD)
        if not len(starts):
            continue
        owner = np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(rows))
        keys = mix(span_hashes(text, starts, ends) ^ languages[owner])
        breaks = np.cumsum(_BREAKS[text], dtype=np.int32)
        joined = np.zeros(len(starts), bool)
        joined[:-1] = (breaks[starts[:-1]] == breaks[starts[1:]]) & (owner[:-1] == owner[1:])
        yield text, starts, ends, owner, np.maximum(keys, np.uint64(1)), joined


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, starts, ends, owner, keys, _ in _worded(batch):
            keys, at, counts = np.unique(keys, return_index=True, return_counts=True)
            words = spans_as_text(LOWER[text], starts[at], ends[at])
            columns = [_key_column(keys), batch.column("lang").take(pa.array(owner[at])), pa.array(words), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "lang", "word", "n"])


class Stripes:
    """Counters of the words after each prefix of ``length`` words."""

    def __init__(self, length: int) -> None:
        self.length, self.size = length, 0
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add to the counts of ``phrases``, whose rows hold a prefix and the word after it."""
        if len(phrases):
            keys = reduce(lambda key, word: mix(key * np.uint64(31) + word), phrases.T)
            self.parts.append((keys, phrases, counts))
            self.size += len(keys)
            if self.size > 2 * GATHERED:
                self.merge()

    def merge(self) -> None:
        if self.parts:
            keys, phrases, counts = (np.concatenate(x) for x in zip(*self.parts, strict=True))
            order = np.argsort(keys)
            first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
            counts = np.add.reduceat(counts[order], first)
            self.parts = [(keys[order[first]], phrases[order[first]], counts)]
            self.size = len(first)

    def take(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Key, words and count of each phrase; the counters start anew."""
        self.merge()
        none = np.empty(0, np.uint64), np.empty((0, self.length + 1), np.uint64), np.empty(0, np.int64)
        parts, self.parts, self.size = self.parts, [], 0
        return parts[0] if parts else none

    def batches(self) -> Iterator[pa.RecordBatch]:
        """A row for each prefix and slice of its followers."""
        _, phrases, counts = self.take()
        if not len(phrases):
            return
        slices = (phrases[:, -1] % np.uint64(SLICES)).astype(np.int32)
        order = np.lexsort((slices, *phrases[:, :-1].T))
        phrases, counts, slices = phrases[order], counts[order], slices[order]
        new = (phrases[1:, :-1] != phrases[:-1, :-1]).any(axis=1) | (slices[1:] != slices[:-1])
        bounds = np.flatnonzero(np.concatenate([[True], new, [True]]))
        for a in range(0, len(bounds) - 1, 20_000):
            own = bounds[a : a + 20_001]
            ends = pa.array((own - own[0]).astype(np.int32))
            prefixes = _key_column(phrases[own[:-1], :-1].ravel())
            columns = [
                pa.ListArray.from_arrays(pa.array(np.arange(len(own), dtype=np.int32) * self.length), prefixes),
                pa.array(slices[own[:-1]]),
                pa.ListArray.from_arrays(ends, _key_column(phrases[own[0] : own[-1], -1].copy())),
                pa.ListArray.from_arrays(ends, pa.array(counts[own[0] : own[-1]])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["prefix", "slice", "next", "n"])


def _fill_stripes(lengths: range, unit: int, shared):
    """Stripes of prefixes of these lengths whose every ``unit`` words in a row may be frequent."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, stripes = shared.value, [Stripes(length) for length in lengths]
        for batch in batches:
            for *_, keys, joined in _worded(batch):
                count, units, good = len(keys), keys, np.ones(len(keys), bool)
                for step in range(1, unit):
                    good[: count - step] &= joined[step - 1 : count - 1]
                    good[count - step :] = False
                    units = mix(units[: count - step] * np.uint64(31) + keys[step:])
                bit = units & np.uint64(8 * len(bits) - 1)
                good[: len(units)] &= (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                padded = np.append(good, np.zeros(LONGEST, bool))
                followed, after = np.append(joined, np.zeros(LONGEST, bool)), np.append(keys, np.zeros(LONGEST, np.uint64))
                at = np.flatnonzero(good)
                for own in stripes:
                    last = at + own.length - unit
                    at = at[padded[last]]
                    end = at + own.length
                    goes_on = padded[end - unit + 1] & followed[end - 1]
                    phrases = np.stack([after[at + step] for step in range(own.length + 1)], axis=1)
                    phrases[~goes_on, -1] = OTHER
                    own.add(phrases, np.ones(len(at), np.int64))
                    at = at[goes_on]
            for own in stripes:
                if own.size > GATHERED:
                    yield from own.batches()
        for own in stripes:
            yield from own.batches()

    return fill


def _merge_stripes(least: int):
    """Merge stripes that come sorted by prefix; frequent followers, and totals under ``OTHER``."""

    def merged(own: Stripes) -> pa.RecordBatch:
        keys, phrases, counts = own.take()
        order = np.lexsort(phrases[:, :-1].T)
        prefixes = phrases[order, :-1]
        first = np.flatnonzero(np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1)))
        totals = np.add.reduceat(counts[order], first)
        often = (phrases[:, -1] != OTHER) & (counts >= least)
        rows = np.concatenate([phrases[often, :-1], prefixes[first]])
        none = np.zeros(len(first), np.uint64)
        columns = [
            pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * own.length), _key_column(rows.ravel())),
            _key_column(np.concatenate([phrases[often, -1], none])),
            _key_column(np.concatenate([keys[often], none])),
            pa.array(np.concatenate([counts[often], totals])),
        ]
        return pa.RecordBatch.from_arrays(columns, ["prefix", "next", "key", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Stripes] = {}
        last = None
        for batch in batches:
            if not len(batch):
                continue
            prefix, follower, n = (batch.column(x) for x in ("prefix", "next", "n"))
            sizes, spread = prefix.value_lengths().to_numpy(), follower.value_lengths().to_numpy()
            words, firsts = prefix.flatten().to_numpy().view(np.uint64), np.cumsum(sizes) - sizes
            # The batch's last prefix may go on in the next batch; the others are complete.
            starts = np.flatnonzero(np.append(True, sizes[1:] != sizes[:-1]))
            bounds = np.append(starts, len(sizes))
            flat, counts = follower.flatten().to_numpy().view(np.uint64), n.flatten().to_numpy()
            at = np.cumsum(spread) - spread
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                length = int(sizes[a])
                own = words[firsts[a] : firsts[a] + length * (b - a)].reshape(-1, length)
                phrases = np.repeat(own, spread[a:b], axis=0)
                i, j = int(at[a]), int(at[b - 1] + spread[b - 1])
                phrases = np.concatenate([phrases, flat[i:j, None]], axis=1)
                new = last is None or len(last) != length or (own[0] != last).any()
                if new and sum(x.size for x in held.values()) > GATHERED:
                    yield from (merged(x) for x in held.values() if x.size)
                    held = {}
                held.setdefault(length, Stripes(length)).add(phrases, counts[i:j])
                last = own[-1]
        yield from (merged(x) for x in held.values() if x.size)

    return merge


def _filter_bits(keys: DataFrame) -> np.ndarray:
    """A bit for each ``key``, at its lowest bits."""
    size = 1 << 16
    while size < min(keys.count() * FILTER_BITS, MOST_FILTER_BITS):
        size *= 2
    bit = F.col("key").bitwiseAND(size - 1) + 1  # the bitmap functions count from 1
    parts = keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    bits = np.zeros(size // 8, np.uint8)
    for part, found in parts.toLocalIterator():  # at most MOST_FILTER_BITS in all
        bits[(part - 1) * 4096 : part * 4096] = np.frombuffer(found, np.uint8)
    return bits


def _stripes(texts: DataFrame, lengths: range, unit: int, frequent: DataFrame, least: int) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(_filter_bits(frequent))
    stripes = texts.mapInArrow(_fill_stripes(lengths, unit, shared), STRIPES)
    stripes = stripes.repartition("prefix", "slice").sortWithinPartitions("prefix")
    return stripes.mapInArrow(_merge_stripes(least), ENTRIES)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, by how much more often they occur than their parts suggest.

    Reads ``text`` and ``lang`` of ``docs``; a text or language that is null counts as
    empty or ``und``.  Phrases are 2 to 5 words in a row, ASCII letters in lower case, without
    a mark of punctuation or a line end between them, that occur ``least`` times or more.
    With ``a`` occurrences, ``l`` and ``r`` of its two parts and ``n`` words in the language, a
    phrase scores ``1000 * a * n / (l * r)``, rounded down, at the cut where that is least,
    the first such cut.  A phrase that only occurs inside one longer phrase is left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties rank
    by ``a``, then by phrase.  Every copy of a repeated row counts; without frequent
    phrases there are no rows.
    """
    store = StageStore(docs.sparkSession)
    language = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", language.alias("lang"), F.xxhash64(language).alias("lang_key"))
    words = texts.mapInArrow(_count_words, WORDS).groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))
    words = store.write(words, "corpus_words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= least)
    texts = texts.drop("lang")

    pairs = store.write(_stripes(texts, range(1, 2), 1, words, least), "word_stripes")
    frequent = pairs.where(F.col("next") != OTHER)
    triples = store.write(_stripes(texts, range(2, 3), 2, frequent, least), "pair_stripes")
    frequent = triples.where(F.col("next") != OTHER)
    longer = store.write(_stripes(texts, range(3, LONGEST), 3, frequent, least), "phrase_stripes")
    entries = pairs.union(triples).union(longer)

    # A prefix's count is the total of its stripe over all slices.
    counts = entries.where(F.col("next") == OTHER).groupBy(F.col("prefix").alias("part")).agg(F.sum("n").alias("f"))
    phrases = entries.where(F.col("next") != OTHER).select(
        F.concat("prefix", F.array("next")).alias("words"), F.col("n").alias("a")
    )
    size = F.size("words")
    extended = phrases.select(F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"), "a")
    extended = extended.groupBy("words").agg(F.max("a").alias("most"))
    phrases = phrases.join(extended, "words", "left").where("most is null or most < a").drop("most")

    spelled = phrases.select("words", F.posexplode("words").alias("place", "key")).join(words.drop("n"), "key")
    spelled = spelled.groupBy("words").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled")
    )
    spelled = spelled.join(totals, "lang").select("words", "lang", F.array_join("spelled.word", " ").alias("phrase"), F.col("total").alias("n"))

    cuts = phrases.join(spelled, "words").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, size))
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    exact = {x: F.col(x).cast("decimal(19,0)") for x in "alrn"}
    score = F.call_function("div", exact["a"] * exact["n"] * 1000, exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def run_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
