"""Token ids of documents as Parquet files made for selective reads.

Each row holds a document's id, its number of tokens, where they start among all tokens of
its file, and the list of ids. The ids are dictionary-encoded, the plain numbers delta-encoded.
Row groups and pages are small and documents lie in id order, so the page index lets a reader
skip to the documents it wants, and questions about lengths read no ids at all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwarden.llm.bpe import encode_column, library_table
from snapwarden.session import ship_package

SCHEMA = "part int, doc_id long, start_in_part long, n_tokens long, token_ids array<int>"

#: Writer settings: version 2 pages delta-encode integers that have no dictionary.
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text and write its ids, followed by ``end_id``, to ``path``.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. Files and rows follow
    ascending ``doc_id``, null ids first. A null or empty text gives ``end_id`` alone.
    """
    ship_package(docs.sparkSession)
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, start = library_table(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, ids in encode_column(table, batch.column("text")):
                at = np.asarray(ids.offsets, np.int64)
                values = np.insert(np.asarray(ids.values), at[1:], end_id)
                at = at + np.arange(len(at))
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lists), part, np.int32)),
                     batch.column("doc_id").slice(low, len(lists)),
                     pa.array(start + at[:-1]), pa.array(np.diff(at)), lists], names=names)
                start += int(at[-1])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SCHEMA).write.options(**LAYOUT).parquet(path))


def read_lengths(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``n_tokens``; the ids
    themselves are not read."""
    return _with_start(spark.read.schema(SCHEMA).parquet(path)).drop("token_ids")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` of every document; filters on
    ``doc_id`` reach the page index."""
    return _with_start(spark.read.schema(SCHEMA).parquet(path))


def _with_start(files: DataFrame) -> DataFrame:
    """The totals of all parts before a part come from one row for each written part."""
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", F.coalesce(F.sum("total").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    return files.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens",
        "token_ids")


def with_checksums(tokens: DataFrame, column: str = "ids_crc32") -> DataFrame:
    """Token rows with the ids replaced by their CRC-32 (unsigned), taken over the ids as
    little-endian unsigned 32-bit integers."""
    kept = [c for c in tokens.columns if c not in ("token_ids", column)]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            at, data = np.asarray(lists.offsets), memoryview(
                np.ascontiguousarray(np.asarray(lists.values), "<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).columns, pa.array(sums, pa.int64())], names=[*kept, column])

    schema = tokens.select(*kept, F.lit(0).cast("long").alias(column)).schema
    return tokens.mapInArrow(check, schema)
