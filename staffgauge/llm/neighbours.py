"""Nearest vectors by cosine, through a navigable small-world graph for each shard.

Vectors are dealt into shards of a bounded size.  A shard's graph has layers: the
lowest holds all vectors, each higher one a random share of those below, and the
highest is small enough to scan.  Links are rows of vector numbers in flat arrays,
stored as Parquet next to the vectors.  A search descends through the layers of every
shard, and the shards' best are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffgauge.sources.stages import StageStore

#: Links that a vector chooses, and those that it has with the ones that chose it.
CHOSEN, LINKS = 16, 32
#: Near vectors among which links are chosen.
CONSIDERED = 48
#: A layer is this many times smaller than the one below; the highest has at most TOP vectors.
THINNING, TOP = 8, 512
#: Best vectors that a search keeps, and those that it follows at a time.
BEAM, STEP = 128, 8

INDEX = "shard int, ids binary, vectors binary, links array<binary>"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def link_layer(vectors: np.ndarray) -> np.ndarray:
    """Links of each vector to near ones in different directions, and back; -1 fills a row."""
    n, chosen = len(vectors), []
    width = min(CONSIDERED, n - 1)
    for a in range(0, n, 512):
        near = vectors[a : a + 512] @ vectors.T
        rows = np.arange(len(near))
        near[rows, rows + a] = -np.inf
        best = np.argpartition(-near, width - 1, axis=1)[:, :width]
        order = np.argsort(-near[rows[:, None], best], axis=1)
        best = np.take_along_axis(best, order, 1)
        to_row = np.take_along_axis(near, best, 1)
        between = np.einsum("bcd,bed->bce", vectors[best], vectors[best])
        taken = np.zeros(best.shape, bool)
        for c in range(width):  # take those nearer to the vector than to any taken before
            rival = np.where(taken[:, :c], between[:, c, :c], -np.inf).max(1, initial=-np.inf)
            taken[:, c] = (to_row[:, c] > rival) & (taken.sum(1) < CHOSEN)
        spare = np.argsort(~taken, axis=1, kind="stable")[:, :CHOSEN]  # the nearest fill what is free
        chosen.append(np.take_along_axis(best, spare, 1))
    forward = np.concatenate(chosen)
    here = np.repeat(np.arange(n), forward.shape[1])
    pairs = np.unique(np.concatenate([here * n + forward.ravel(), forward.ravel() * n + here]))
    source, target = pairs // n, pairs % n
    near = np.einsum("bd,bd->b", vectors[source], vectors[target])
    order = np.lexsort((-near, source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    links = np.full((n, LINKS), -1, np.int32)
    links[source[place < LINKS], place[place < LINKS]] = target[place < LINKS]
    return links


def build_layers(vectors: np.ndarray) -> list[np.ndarray]:
    """Links of each layer from the lowest up; a layer's vectors are the first ones.

    The vectors must be in random order.  The highest layer has no links.
    """
    layers, n = [], len(vectors)
    while n > TOP:
        layers.append(link_layer(vectors[:n]))
        n = max(TOP, n // THINNING)
    return layers


def search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``BEAM`` near vectors for each query and their cosines, nearest first; -1 fills."""
    near = queries @ vectors[: TOP if layers else len(vectors)].T
    best = np.argsort(-near, axis=1)[:, :BEAM]
    near = np.take_along_axis(near, best, 1)
    rows = np.arange(len(queries))[:, None]
    for links in reversed(layers):
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last place is for -1
        seen[:, -1] = True
        seen[rows, best] = True
        followed = np.zeros(best.shape, bool)
        while not followed.all():
            step = np.argsort(np.where(followed, np.inf, -near), axis=1)[:, :STEP]
            fresh = ~np.take_along_axis(followed, step, 1)
            np.put_along_axis(followed, step, True, 1)
            found = np.where(fresh[:, :, None], links[np.take_along_axis(best, step, 1)], -1)
            found = np.sort(found.reshape(len(queries), -1), axis=1)
            again = np.zeros(found.shape, bool)
            again[:, 1:] = found[:, 1:] == found[:, :-1]
            found[again | seen[rows, found]] = -1
            seen[rows, found] = True
            i, j = np.nonzero(found >= 0)
            cosines = np.full(found.shape, -np.inf, np.float32)
            cosines[i, j] = np.einsum("bd,bd->b", queries[i], vectors[found[i, j]])
            best, near = np.hstack([best, found]), np.hstack([near, cosines])
            followed = np.hstack([followed, found < 0])
            top = np.argsort(-near, axis=1, kind="stable")[:, :BEAM]
            best, near, followed = (np.take_along_axis(x, top, 1) for x in (best, near, followed))
    return best, near


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows that have a direction; repeated rows once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select("vec_id", "embedding")
        .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        .distinct()
    )


def build_index(vectors: DataFrame, k: int, shard_rows: int = 8192) -> DataFrame:
    """A graph for each shard of about ``shard_rows`` vectors, to find up to ``k`` nearest.

    Vectors of different lengths are never compared.  Of equal vectors only the ``k + 1`` with the smallest ids are indexed: ties go to
    smaller ids, and a query may be one of them itself.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    kept = usable(vectors).withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    shards = max(1, math.ceil(vectors.count() / shard_rows))

    def build(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        order = np.argsort(ids)
        order = order[np.random.default_rng(1).permutation(len(ids))]
        rows = np.stack(table["embedding"].to_numpy())[order].astype(np.float32)
        links = [x.tobytes() for x in build_layers(unit_rows(rows))]
        columns = [[table["shard"][0].as_py()], [ids[order].tobytes()], [rows.tobytes()], [links]]
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
        return pa.table(
            [pa.array(x, t) for x, t in zip(columns, kinds, strict=True)],
            ["shard", "ids", "vectors", "links"],
        )

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    return kept.select(shard, "vec_id", "embedding").groupBy("shard", F.size("embedding")).applyInArrow(
        build, INDEX
    )


def search_index(index: DataFrame, queries: DataFrame, k: int, block_rows: int = 2048) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine of the
    original vectors in double precision; ties go to the smaller ``vec_id``.  Queries
    without a direction have no rows, and fewer candidates than ``k`` give fewer rows.
    Queries meet the shards in blocks of about ``block_rows``.
    """
    queries = usable(queries)
    blocks = max(1, math.ceil(queries.count() / block_rows))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block")
    packed = queries.groupBy(block).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    shards = F.broadcast(index.agg(F.collect_set("shard").alias("shards")))  # one number for each
    asked = packed.join(shards).select("queries", F.explode("shards").alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = np.frombuffer(row["ids"].as_py(), np.int64)
                vectors = np.frombuffer(row["vectors"].as_py(), np.float32).reshape(len(ids), -1)
                layers = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in row["links"].as_py()]
                asked = row["queries"].values
                asked_ids = asked.field("vec_id").to_numpy()
                wanted = [x.astype(np.float32) for x in asked.field("embedding").to_numpy(zero_copy_only=False)]
                right = np.array([len(x) == vectors.shape[1] for x in wanted])
                if not right.any():
                    continue
                asked_ids, wanted = asked_ids[right], np.stack([x for x, y in zip(wanted, right, strict=True) if y])
                for a in range(0, len(asked_ids), 512):
                    query, own = wanted[a : a + 512].astype(np.float64), asked_ids[a : a + 512]
                    found, _ = search_layers(unit_rows(vectors), layers, unit_rows(query))
                    found = found[:, : 2 * k + 1]
                    near = vectors[found].astype(np.float64)
                    scores = np.einsum("bd,bcd->bc", query, near) / (
                        np.linalg.norm(query, axis=1)[:, None] * np.linalg.norm(near, axis=2)
                    )
                    ok = (found >= 0) & (ids[found] != own[:, None])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.broadcast_to(own[:, None], ok.shape)[ok]), pa.array(ids[found][ok]), pa.array(scores[ok])],
                        ["query_id", "vec_id", "score"],
                    )

    found = index.join(asked, "shard").mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest of all vectors for each whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    index = StageStore(spark).write(build_index(vectors, 5), "vector_index")
    return search_index(index, vectors.where("vec_id % 50 = 0"), 5)
