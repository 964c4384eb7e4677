"""Token ids in ORC files, in order of document id.

Each row holds a document's ids, which ORC stores as run-length encoded
integers in stripes that tasks read in parallel.  Row indexes and Bloom filters
on ``doc_id`` let a reader that looks for some documents skip the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffgauge.llm.text import text_slices
from staffgauge.llm.tokens import PieceTokenizer
from staffgauge.sources.stages import new_version, stage_root

FILE_COLUMNS = "part int, part_start long, doc_id long, n_tokens long, ids array<int>"


def _encoder(tokenizer: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, start = PieceTokenizer.of(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, text, offsets in text_slices(batch.column("text")):
                ids, bounds = codec.encode(text, offsets)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                counts = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(counts), part, np.int32)),
                        pa.array(start + bounds[:-1]),
                        batch.column("doc_id").slice(row, len(counts)),
                        pa.array(counts),
                        pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32)),
                    ],
                    ["part", "part_start", "doc_id", "n_tokens", "ids"],
                )
                start += int(bounds[-1])

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole text and write the ids to new ORC files under ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Files
    and their rows are in ascending order of ``doc_id``, null first; rows with
    the same id are ordered by text.  Each document's ids end with ``end_id``,
    so a null or empty text has that id alone.  An empty table gives no rows.
    """
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    (
        ordered.mapInArrow(_encoder(tokenizer, end_id), FILE_COLUMNS)
        .write.option("orc.compress", "ZSTD")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it.  A filter on
    ``doc_id`` reaches the files' indexes.
    """
    files = spark.read.schema(FILE_COLUMNS).orc(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row for each file
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    return files.join(F.broadcast(parts.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        bounds = lists.offsets.to_numpy().tolist()
        ids = memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
        sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        kept = [batch.column(x) for x in ("doc_id", "start", "n_tokens")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
        )


def token_file_digest(tokens: DataFrame) -> DataFrame:
    """Each document's place and count, and the checksum of its ids as 32-bit integers."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back and digest what they hold."""
    path = f"{stage_root(spark)}/token_files/{new_version()}"
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, "byte_bpe_50k.json")
    return token_file_digest(read_token_files(spark, path))
