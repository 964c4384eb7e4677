"""Near duplicates through MinHash signatures made from two permutations.

The first permutation scatters the shingles over a circle, the second orders the places on
it.  Turning the second by one place more for each coordinate gives a whole signature,
where usual MinHash needs a permutation for each.  Coordinates are joined to bands; sets
that agree in a band are compared shingle by shingle, so every link is exact.

In each band's bucket, one set leads: the one that meets most others.  The sets that meet
a leader form a neighbourhood, and a task compares neighbours until all are linked or told
apart.  Only what a neighbourhood too large for one task leaves unlinked is compared across its parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgauge.llm.graphs import connected_components
from staffgauge.llm.set_join import least_overlap, shingle_sets
from staffgauge.llm.text import text_slices
from staffgauge.sources.stages import StageStore

#: Coordinates that a band joins, and how often two sets that are just similar enough may share none.
BAND_ROWS, MISSED = 5, 1e-6
#: Shingles and sets that a task compares at once.
TASK_SHINGLES, TASK_SETS = 1_000_000, 4096
SIGNED = "doc_id long, text_key long, id long, n long, bands array<long>"
COMPARED = "leader long, part long, a long, b long, with_leader boolean"


def band_count(percent: int) -> int:
    """Bands that leave at most ``MISSED`` of the pairs at the limit of similarity without a bucket in common."""
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def _scatter(keys: np.ndarray) -> np.ndarray:
    """The first permutation: places on a circle of 2^32."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (keys >> np.uint64(32)).astype(np.uint32)


def _order(places: np.ndarray) -> np.ndarray:
    """The second permutation, of the numbers below 2^32."""
    places = (places ^ (places >> np.uint32(16))) * np.uint32(0x7FEB352D)
    places = (places ^ (places >> np.uint32(15))) * np.uint32(0x846CA68B)
    return places ^ (places >> np.uint32(16))


def signatures(shingles: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """``length`` coordinates of each set that is not empty."""
    places, starts = _scatter(shingles), bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), length), np.uint32)
    for turn in range(length if len(starts) else 0):
        out[:, turn] = np.minimum.reduceat(_order(places - np.uint32(turn)), starts)
    return out


def _sign(words: int, bands: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, BAND_ROWS + 1, dtype=np.uint64)
        for batch in batches:
            for row, text, offsets in text_slices(batch.column("text")):
                shingles, bounds, sets, _ = shingle_sets(text, offsets, words)
                size = np.diff(bounds)
                signed = signatures(shingles, bounds, bands * BAND_ROWS).reshape(-1, bands, BAND_ROWS)
                keys = (signed * powers).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
                ends = np.concatenate([[0], np.cumsum((size > 0) * bands)]).astype(np.int32)
                columns = [
                    *(batch.column(x).slice(row, len(size)) for x in ("doc_id", "text_key")),
                    pa.array(sets.view(np.int64)),
                    pa.array(size),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "id", "n", "bands"])

    return sign


def link_sets(
    shingles: np.ndarray, bounds: np.ndarray, pivots: np.ndarray, percent: int
) -> np.ndarray:
    """A label for each set, equal for sets linked through the ``pivots``.

    Each pivot is compared with all sets that do not have its label yet.
    """
    size, labels = np.diff(bounds), np.arange(len(bounds) - 1)
    values, codes = np.unique(shingles, return_inverse=True)
    inside = np.zeros(len(values), bool)
    for i in pivots.tolist():
        apart = labels != labels[i]
        if not apart.any():
            break
        own = codes[bounds[i] : bounds[i + 1]]
        inside[own] = True
        shared = np.add.reduceat(inside[codes], bounds[:-1], dtype=np.int64)
        inside[own] = False
        near = apart & (shared >= least_overlap(size, size[i], percent))
        if near.any():
            labels[np.isin(labels, labels[near])] = labels[i]
    return labels


def _compare(words: int, percent: int):
    """Compare the sets of each leader's part, which come together; a row for each set with its label."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            rows = np.stack([batch.column(x).to_numpy() for x in ("leader", "part", "id", "pivot")], axis=1)
            for first, text, offsets in text_slices(batch.column("text")):
                shingles, bounds, *_ = shingle_sets(text, offsets, words)
                own = rows[first : first + len(bounds) - 1]
                new = (own[1:, :2] != own[:-1, :2]).any(axis=1)
                cuts = np.flatnonzero(np.concatenate([[True], new, [True]])).tolist()
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    if held and (held[-1][0][-1, :2] != own[a, :2]).any():
                        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
                        held = []
                    held.append((own[a:b], np.diff(bounds[a : b + 1]), shingles[bounds[a] : bounds[b]]))
        if held:
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, gathered = [], 0
        for rows, size, shingles in parts(batches):
            # A set may come twice, as a repeated row or in two roles; pivots come first.
            once = np.append(True, rows[1:, 2] != rows[:-1, 2])
            rows, shingles, size = rows[once], shingles[np.repeat(once, size)], size[once]
            pivots = np.flatnonzero(rows[:, 3])
            leading = rows[:, 2] == rows[:, 0]
            pivots = pivots[np.argsort(~leading[pivots], kind="stable")]
            labels = link_sets(shingles, np.concatenate([[0], np.cumsum(size)]), pivots, percent)
            with_leader = np.isin(labels, labels[leading])
            out.append((*rows[:, :3].T, rows[labels, 2], with_leader))
            gathered += len(rows)
            if gathered > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names)
                out, gathered = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names)

    names = ["leader", "part", "a", "b", "with_leader"]
    return compare


def minhash_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, task_shingles: int = TASK_SHINGLES
) -> DataFrame:
    """Group near duplicates; one row for each row of ``docs``, of which ``doc_id`` and ``text`` are read.

    Two documents link when the distinct ``words``-word shingles that they share are at least
    ``percent`` in a hundred of those that either has.  Returns ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` of those linked directly or through others,
    and ``kept``, true for the document with that id.  A text with fewer words is one shingle.
    A null text or one without words links with nothing and is kept.  A row without an id is kept
    only if no row of its group has one.  Copies are one set from the start.  Of pairs that are
    just similar enough, one in a million may be missed.
    """
    store = StageStore(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = store.write(texts.mapInArrow(_sign(words, band_count(percent)), SIGNED), "signatures")
    sets = signed.where("n > 0").groupBy("id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("row"), F.min("doc_id").alias("smallest"), F.max("n").alias("n")
    )
    sets = store.write(sets, "signed_sets")

    buckets = signed.select("id", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("met")).where("met > 1")
    buckets = store.write(buckets.join(shared, "bucket"), "shared_buckets")
    rank = buckets.join(buckets.groupBy("id").agg(F.sum("met").alias("meets")), "id")
    leaders = rank.groupBy("bucket").agg(F.max(F.struct("meets", "id")).alias("leader"))
    near = buckets.join(leaders, "bucket").select(F.col("leader.id").alias("leader"), "id").distinct()
    near = store.write(near.join(sets.select("id", "row", "n"), "id"), "neighbourhoods")

    def part_count(rows: DataFrame, name: str) -> DataFrame:
        parts = F.greatest(F.sum("n") / task_shingles, F.count("*") / TASK_SETS)
        return rows.groupBy("leader").agg(F.ceil(parts).alias(name))

    def compared(routes: DataFrame, name: str) -> DataFrame:
        """Compare the sets that each part of ``routes`` brings together."""
        routes = routes.select("leader", "part", "id", "pivot", F.col("row.doc_id").alias("own_id"), F.col("row.text_key").alias("own_key"))
        same = (F.col("text_key") == F.col("own_key")) & F.col("doc_id").eqNullSafe(F.col("own_id"))
        rows = texts.join(routes, same).select("leader", "part", "id", "pivot", "text")
        rows = rows.repartition("leader", "part").sortWithinPartitions("leader", "part", "id", F.desc("pivot"))
        return store.write(rows.mapInArrow(_compare(words, percent), COMPARED), name)

    def dealt(parts: str):
        return F.pmod(F.xxhash64("id"), F.col(parts))

    def every(parts: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    near = near.join(part_count(near, "parts"), "leader").withColumn("pivot", F.lit(1).cast("long"))
    # The leader comes to every part of its neighbourhood.
    whole = near.where("id = leader").withColumn("part", every("parts"))
    routes = near.where("id != leader").withColumn("part", dealt("parts")).unionByName(whole)
    links = compared(routes, "neighbour_links")

    large = near.where("parts > 1").drop("pivot")
    apart = links.where("not with_leader").select("leader", F.col("a").alias("id"))
    apart = store.write(large.join(apart, ["leader", "id"]), "unlinked_neighbours")
    if not apart.isEmpty():
        blocks = part_count(apart, "blocks")
        apart = apart.join(blocks, "leader").withColumns({"block": dealt("blocks"), "other": every("parts")})
        others = large.join(blocks, "leader").withColumns({"other": dealt("parts"), "block": every("blocks")})
        routes = apart.withColumn("pivot", F.lit(1).cast("long")).unionByName(others.withColumn("pivot", F.lit(0).cast("long")))
        links = links.union(compared(routes.withColumn("part", F.col("block") * F.col("parts") + F.col("other")), "far_links"))

    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    rooted = sets.join(groups, "id", "left").select("id", "smallest", F.coalesce("root", "id").alias("root"))
    first = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = rooted.join(first, "root").select("id", "component_id")
    out = signed.select("doc_id", "id", "n").join(named, "id", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def run_minhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of all documents that share at least 85 % of their 3-word shingles."""
    return minhash_groups(spark.read.parquet(f"{tables}/documents.parquet"), words=3, percent=85)
