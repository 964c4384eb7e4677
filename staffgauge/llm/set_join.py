"""Groups of documents whose word shingles are nearly the same.

An exact similarity join on sets, with nothing decided by chance.  Two similar sets
share several of their rarest shingles, so each set is listed under those only.  A list
is ordered by set size and place, and blocks that are too far apart in either are skipped
together.  Each set is first compared with the one of its lists that shares most with
others, which of edited copies is the original; sets that turn out similar to the same one are one group, and that answer spares them the comparison with
each other.  Only sets of different groups are then compared across.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staffgauge.llm.graphs import connected_components
from staffgauge.llm.tally import Tally
from staffgauge.llm.text import SPACED, mix, span_hashes, text_slices, word_spans
from staffgauge.sources.stages import StageStore

DOCS, COMMON, WORDS = 0, 1, 2
#: A shingle is common if it makes up one in so many of all; there are no more such.
SHARE = 1 << 20
#: A word is frequent if it makes up one in so many of all.
WORD_SHARE = 1 << 16
#: Lists up to this long are compared place by place, longer ones set by set.
SHORT = 32
#: Bits that mark which sets are to be compared.
MARKS = 1 << 26
LISTED = "shingle long, size int, place int, id long"


def shingle_sets(
    text: np.ndarray, offsets: np.ndarray, words: int, frequent: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row in ascending order, each row's first, and an id of each set.

    Last comes how common each shingle's words are: how many doublings of the least
    share the ``frequent`` ones among them reach, a table of hashes and such numbers.

    A row of fewer words has all of them as its one shingle; a row without any has none.
    Shingles and sets are known by 64-bit hashes.
    """
    starts, ends, rows = word_spans(text, offsets, SPACED)
    keys, counts = span_hashes(text, starts, ends), np.diff(rows)
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    first = np.repeat(rows[:-1] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(owner))
    last, keys = rows[1:][owner], np.append(keys, np.zeros(words, np.uint64))
    shingles, usual = np.zeros(len(owner), np.uint64), np.zeros(len(owner), np.uint8)
    if frequent is not None and len(frequent):
        at = np.minimum(np.searchsorted(frequent["key"], keys), len(frequent) - 1)
        known = np.where(frequent["key"][at] == keys, frequent["doublings"][at], 0).astype(np.uint8)
    for step in range(words):
        word = np.where(first + step < last, keys[first + step], np.uint64(0))
        shingles = mix(shingles * np.uint64(31) + word)
        if frequent is not None and len(frequent):
            usual += np.where(first + step < last, known[first + step], 0).astype(np.uint8)
    order = np.argsort(shingles)
    small = np.uint16 if len(sizes) < 1 << 16 else np.int64
    order = order[np.argsort(owner[order].astype(small), kind="stable")]
    shingles, owner, usual = shingles[order], owner[order], usual[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner, usual = shingles[new], owner[new], usual[new]
    bounds = np.searchsorted(owner, np.arange(len(sizes) + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(7)))])
    sets = mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    return shingles, bounds, sets, usual


def least_overlap(a, b, percent: int):
    """Shingles that sets of these sizes must share to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def _measure(words: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, often = Tally(), Tally()
        for batch in batches:
            for row, text, offsets in text_slices(batch.column("text")):
                shingles, bounds, sets, _ = shingle_sets(text, offsets, words)
                n = len(sets)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, DOCS, np.int32)),
                        batch.column("doc_id").slice(row, n),
                        pa.array(sets.view(np.int64)),
                        pa.array(np.diff(bounds)),
                    ],
                    ["kind", "doc_id", "id", "n"],
                )
                keys, counts = np.unique(shingles, return_counts=True)
                common.add(keys[counts > 2], counts[counts > 2])
                starts, ends, _ = word_spans(text, offsets, SPACED)
                keys, counts = np.unique(span_hashes(text, starts, ends), return_counts=True)
                often.add(keys[counts > 4], counts[counts > 4])
        for part in (*common.batches(COMMON), *often.batches(WORDS)):
            none = pa.nulls(len(part), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("kind"), none, part.column("key"), part.column("n")],
                ["kind", "doc_id", "id", "n"],
            )

    return measure


def _list_rarest(words: int, percent: int, shared):
    """Each set's rarest shingles, as many as it may lack from a similar one, and one more."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts, frequent = shared.value
        seen: set[int] = set()
        for batch in batches:
            for _, text, offsets in text_slices(batch.column("text")):
                shingles, bounds, sets, usual = shingle_sets(text, offsets, words, frequent)
                size = np.diff(bounds)
                owner = np.repeat(np.arange(len(size)), size)
                often = usual.astype(np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    often = np.where(common[at] == shingles, counts[at] + 256, often)
                order = np.argsort((owner << 40) + np.minimum(often, (1 << 40) - 1), kind="stable")
                place = np.arange(len(order)) - bounds[owner]
                fresh = np.array([x not in seen and not seen.add(x) for x in sets.tolist()], bool)
                listed = fresh[owner] & (place <= size[owner] - -(-percent * size[owner] // 100))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shingles[order][listed].view(np.int64)),
                        pa.array(size[owner][listed].astype(np.int32)),
                        pa.array(place[listed].astype(np.int32)),
                        pa.array(sets[owner][listed].view(np.int64)),
                    ],
                    ["shingle", "size", "place", "id"],
                )

    return rarest


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of sorted rows, cut so that the rows of a shingle stay together."""
    held: list[dict[str, np.ndarray]] = []
    for batch in batches:
        rows = {x: batch.column(x).to_numpy() for x in batch.schema.names}
        key = rows["shingle"]
        if not len(key):
            continue
        cut = int(np.searchsorted(key, key[-1]))
        if held and held[-1]["shingle"][-1] != key[-1]:
            held.append({x: v[:cut] for x, v in rows.items()})
            yield {x: np.concatenate([h[x] for h in held]) for x in rows}
            held = []
        elif not held and cut:
            yield {x: v[:cut] for x, v in rows.items()}
        else:
            cut = 0
        held.append({x: v[cut:] for x, v in rows.items()})
    if held:
        yield {x: np.concatenate([h[x] for h in held]) for x in held[0]}


def _several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of several sets, each set once."""
    for rows in _whole_lists(batches):
        key, ids = rows["shingle"], rows["id"]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
        key = key[new]
        several = np.searchsorted(key, key, "right") - np.searchsorted(key, key) > 1
        yield pa.RecordBatch.from_arrays([pa.array(v[new][several]) for v in rows.values()], list(rows))


def _cross_groups(percent: int):
    """Pairs of sets from different groups on the same list that may be similar.

    A pair comes once for each of its lists, so that their number tells more.
    """

    def near(rows: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether what two sets have before and after a shared shingle can suffice."""
        size, place = rows["size"], rows["place"]
        most = np.minimum(place[i], place[j]) + np.minimum(size[i] - place[i], size[j] - place[j])
        return most >= least_overlap(size[i], size[j], percent)

    def pairs(rows: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        key, root = rows["shingle"], rows["root"]
        bounds = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        length = np.repeat(np.diff(bounds), np.diff(bounds))
        for step in range(1, min(SHORT, len(key))):
            i = np.flatnonzero((key[step:] == key[:-step]) & (length[step:] <= SHORT))
            if not len(i):
                break
            i = i[root[i] != root[i + step]]
            yield i, i + step
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a <= SHORT or (root[a:b] == root[a]).all():
                continue
            roots, number, counts = np.unique(root[a:b], return_inverse=True, return_counts=True)
            largest = number == counts.argmax()
            # Sets of one size and place form a block; a block is taken or skipped at once.
            blocks = np.stack([rows["size"][a:b], rows["place"][a:b]])
            _, first, block = np.unique(blocks, axis=1, return_index=True, return_inverse=True)
            for i in np.flatnonzero(~largest).tolist():
                taken = near(rows, np.full(len(first), a + i), a + first)[block.ravel()]
                j = np.flatnonzero(taken & (number != number[i]) & (largest | (np.arange(b - a) > i)))
                yield np.full(len(j), a + i), a + j

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_lists(batches):
            rows["size"], rows["place"] = rows["size"].astype(np.int64), rows["place"].astype(np.int64)
            for i, j in pairs(rows):
                kept = near(rows, i, j)
                i, j = i[kept], j[kept]
                swap = rows["id"][i] > rows["id"][j]
                i, j = np.where(swap, j, i), np.where(swap, i, j)
                columns = [rows["id"][i], rows["id"][j], rows["size"][i], rows["size"][j]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b", "size_a", "size_b"])

    return cross


def _marked_sets(words: int, shared):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen = shared.value, set()
        for batch in batches:
            for _, text, offsets in text_slices(batch.column("text")):
                shingles, bounds, sets, _ = shingle_sets(text, offsets, words)
                bit = sets & np.uint64(MARKS - 1)
                marked = marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
                out = [i for i in np.flatnonzero(marked).tolist() if sets[i] not in seen and not seen.add(sets[i])]
                rows = [shingles[bounds[i] : bounds[i + 1]].tobytes() for i in out]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sets[out].view(np.int64)), pa.array(rows, pa.binary())], ["id", "shingles"]
                )

    return sets_of


def _similar(percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                keep.append(int((x[at] == y).sum()) >= least_overlap(len(x), len(y), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return similar


def _grouped_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each row its ``doc_id``, set ``id``, ``n_shingles`` and group ``root``, null without words."""
    spark = docs.sparkSession
    store, texts = StageStore(spark), docs.select("text")
    measured = docs.select("doc_id", "text").mapInArrow(_measure(words), "kind int, doc_id long, id long, n long")
    measured = store.write(measured, "shingle_sets")
    members = measured.where(F.col("kind") == DOCS).drop("kind")
    total = members.agg(F.sum("n")).first()[0] or 0
    counts = measured.where(F.col("kind") != DOCS).groupBy("kind", "id").agg(F.sum("n").alias("n"))

    def frequent(kind: int, share: int) -> tuple[np.ndarray, np.ndarray]:
        """Those that make up one in ``share``, of which there are at most so many."""
        own = counts.where((F.col("kind") == kind) & (F.col("n") >= total / share)).toPandas()
        keys = own["id"].to_numpy(np.int64).view(np.uint64)
        return keys[np.argsort(keys)], own["n"].to_numpy(np.int64)[np.argsort(keys)]

    common, (keys, often) = frequent(COMMON, SHARE), frequent(WORDS, WORD_SHARE)
    usual = np.zeros(len(keys), [("key", np.uint64), ("doublings", np.uint8)])
    usual["key"], usual["doublings"] = keys, 1 + np.log2(np.maximum(often * WORD_SHARE / max(total, 1), 1))
    shared = spark.sparkContext.broadcast((*common, usual))

    def by_shingle(rows: DataFrame) -> DataFrame:
        return rows.repartition("shingle").sortWithinPartitions("shingle", "size", "id")

    lists = by_shingle(texts.mapInArrow(_list_rarest(words, percent, shared), LISTED))
    lists = store.write(lists.mapInArrow(_several, LISTED), "shingle_lists")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose sets are similar, by their whole sets."""
        pairs = store.write(pairs, "set_pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
        bit = F.col("id").bitwiseAND(MARKS - 1) + 1  # the bitmap functions count from 1
        bits = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
        )
        marks = np.zeros(MARKS // 8 + 4096, np.uint8)
        for part, found in bits.collect():  # at most MARKS bits in all
            marks[(part - 1) * 4096 : part * 4096] = np.frombuffer(found, np.uint8)
        sets = texts.mapInArrow(
            _marked_sets(words, spark.sparkContext.broadcast(marks)), "id long, shingles binary"
        )
        sets = store.write(sets, "listed_sets").dropDuplicates(["id"])
        pairs = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
        return store.write(pairs.mapInArrow(_similar(percent), "a long, b long"), "set_links")

    def shared_lists(a, b):
        """Lists that similar sets share at least, given their sizes."""
        both = F.ceil((a + b) * percent / (100 + percent))
        # Of as many rarest shingles as a set is listed under, it can lack what the other has not.
        return F.least(*(F.floor(x * (100 - percent) / 100) + 1 - (x - both) for x in (a, b)))

    hubs = lists.join(lists.groupBy("id").agg(F.count("*").alias("lists")), "id")
    hubs = hubs.groupBy("shingle").agg(F.max(F.struct("lists", "size", "id")).alias("hub"))
    leading = lists.join(hubs, "shingle").where("id != hub.id")
    leading = leading.groupBy(F.col("hub.id").alias("a"), F.col("id").alias("b")).agg(
        F.count("*").alias("n"), F.max("hub.size").alias("size_a"), F.max("size").alias("size_b")
    )
    sizes = F.col("size_a"), F.col("size_b")
    near = F.least(*sizes) * 100 >= F.greatest(*sizes) * percent
    likely = near & (F.col("n") * 4 >= shared_lists(*sizes))
    first = linked(leading.where(likely).select("a", "b"))
    groups = connected_components(first)
    grouped = lists.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "shingle", "size", "place", "id", F.coalesce("root", "id").alias("root")
    )
    across = by_shingle(grouped).mapInArrow(
        _cross_groups(percent), "a long, b long, size_a long, size_b long"
    )
    across = across.groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("n"))
    across = across.where(F.col("n") >= shared_lists(F.col("size_a"), F.col("size_b")))
    groups = connected_components(first.union(linked(across.select("a", "b"))))

    return members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "doc_id", "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("root", "id")).alias("root")
    )


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of shingles, directly or through others.

    Two documents link when the ``words``-word shingles that they share are at least
    ``percent`` in a hundred of those that either has.  One row for each row of ``docs``, of which ``doc_id``
    and ``text`` are read: ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    of its group, itself included.  Texts without words link with nothing.  Copies are
    one set from the start, so however many there are, they cost one.
    """
    members = _grouped_rows(docs, words, percent)
    smallest = members.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return members.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def _with_set_ids(words: int, name: str):
    """Rows with the id of their set as a last column, null without words."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [pa.array([], pa.int64())]
            for _, text, offsets in text_slices(batch.column("text")):
                _, bounds, sets, _ = shingle_sets(text, offsets, words)
                ids.append(pa.array(sets.view(np.int64), mask=np.diff(bounds) == 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.concat_arrays(ids)], [*batch.schema.names, name])

    return add


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest ``doc_id`` stays.

    All columns stay as they are.  Rows are told apart by id and set of shingles, so texts
    that share an id are judged one by one; of several with the smallest id, the one with the
    smallest set id stays.  A row without an id stays only if no row of its group has one.
    A row repeated with the same id and words stays once.
    """
    members = _grouped_rows(docs, words, percent).where("root is not null")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "id")
    first = members.groupBy("root").agg(F.min(rank).alias("first"))
    others = members.join(first, "root").where(~rank.eqNullSafe(F.col("first")))
    others = others.select("doc_id", "id")
    # The columns added here must not meet any that the documents have.
    longest = max(map(len, docs.columns))
    own, blank, other_id, other_set = (f"{name}_{'':_<{longest}}" for name in ("set", "blank", "other_id", "other_set"))
    others = others.toDF(other_id, other_set)
    marked = docs.mapInArrow(_with_set_ids(words, own), StructType([*docs.schema, StructField(own, LongType())]))
    same = F.col("doc_id").eqNullSafe(F.col(other_id)) & (F.col(own) == F.col(other_set))
    kept = marked.join(others, same, "left_anti")
    kept = kept.withColumn(blank, F.when(F.col(own).isNull(), F.col("text")))
    return kept.dropDuplicates(["doc_id", own, blank]).select(*(F.col(f"`{c}`") for c in docs.columns))


def run_similar_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of all documents that share nine in ten of their 3-word shingles."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"), words=3, percent=90)
