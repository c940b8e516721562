"""Documents kept in parts, and questions that all parts ask of each other.

Comparing every word, shingle or window of a corpus with all others would cost one shuffled
row for each. Here a part of the documents (what one task has read) sends its keys packed in
one binary row to each bucket of the key space. The bucket's task sees all parts' keys in
that range at once and sends each part one answer per key. Documents are written once as a
table bucketed by part, so joining the answers to them moves no text.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwarden.session import checkpoint_dir, ship_package

def with_columns_replaced(schema: T.StructType, dropped: list[str],
                          added: list[T.StructField]) -> T.StructType:
    """``schema`` without ``dropped`` and without fields named as one of ``added``, which
    follow at the end."""
    gone = {*dropped, *(f.name for f in added)}
    return T.StructType([*(f for f in schema.fields if f.name not in gone), *added])


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/snapwarden-llm/{name}-{uuid.uuid4().hex}"


def save(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: later steps neither
    repeat its work nor depend on the executors that did it."""
    spark, path = df.sparkSession, work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: A part has this many documents at most (as a power of 2), which bounds a task's memory.
PART_ROWS_LOG2 = 13


class Parts:
    """Documents in a table bucketed by ``part``, with the columns ``part``, ``row`` (unique),
    ``doc_id``, ``text`` and ``rest``, a struct of all others."""

    def __init__(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"):
        spark = self.spark = docs.sparkSession
        ship_package(spark)
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.key_ranges = 2 * partitions
        self.schema, self.id_column, self.text_column = docs.schema, id_column, text_column
        self.rest = [c for c in docs.columns if c not in (id_column, text_column)]
        rest = F.struct(*[F.col(f"`{c}`") for c in self.rest] or [F.lit(True).alias("none")])
        name = f"snapwarden_parts_{uuid.uuid4().hex}"
        row = F.monotonically_increasing_id()
        (docs.select(F.shiftright(row, PART_ROWS_LOG2).alias("part"), row.alias("row"),
                     F.col(id_column).cast("long").alias("doc_id"),
                     F.col(text_column).alias("text"), rest.alias("rest"))
         .write.option("path", work_folder(spark, "parts")).option("compression", "zstd")
         .bucketBy(partitions, "part").saveAsTable(name))
        self.table = spark.table(name)

    def run(self, step: Callable[..., pa.Table], schema: str | T.StructType,
            told: Sequence[Answers] = (), read: Sequence[str] = ("doc_id", "text")) -> DataFrame:
        """``step(documents, *readers)`` for every part, its documents in a fixed order.

        For each of the ``told`` answers, a reader gives the answers to the keys passed to it,
        which must be the keys that this part asked about, in the same order.
        """
        grouped = self.table.select("part", "row", *read).groupBy("part")
        if not told:
            return grouped.applyInArrow(lambda documents: step(_in_order(documents)), schema)
        frames = [a.frame.select("part", "bucket", "packed", F.lit(k).alias("asked"))
                  for k, a in enumerate(told)]
        kinds, buckets = [a.kind for a in told], self.key_ranges

        def step_told(documents: pa.Table, packed: pa.Table) -> pa.Table:
            return step(_in_order(documents), *[
                _reader(packed.filter(pc.equal(packed["asked"], k)), kind, buckets)
                for k, kind in enumerate(kinds)])

        answers = functools.reduce(DataFrame.unionAll, frames).groupBy("part")
        return grouped.cogroup(answers).applyInArrow(step_told, schema)

    def only(self, rows: DataFrame) -> DataFrame:
        """The documents whose ``part`` and ``row`` are in ``rows``, in their first shape."""
        def pick(documents: pa.Table, chosen: pa.Table) -> pa.Table:
            return documents.filter(pc.is_in(documents["row"], chosen["row"].combine_chunks()))

        found = (self.table.groupBy("part").cogroup(rows.select("part", "row").groupBy("part"))
                 .applyInArrow(pick, self.table.schema))
        return self.restored(found)

    def restored(self, found: DataFrame, *added: str) -> DataFrame:
        """``found`` (``doc_id``, ``text``, ``rest`` and ``added``) with the columns, types and
        names of the documents given, and ``added`` in place of any of that name."""
        columns = {self.id_column: F.col("doc_id").cast(self.schema[self.id_column].dataType),
                   self.text_column: F.col("text")}
        columns |= {c: F.col("rest")[c] for c in self.rest}
        return found.select(*[columns[c].alias(c) for c in self.schema.names if c not in added],
                            *added)

    def ask(self, questions: Callable[..., tuple[np.ndarray, np.ndarray]], sent: np.dtype,
            answer: Callable[[np.ndarray], tuple[np.ndarray, list[float]]], kind: np.dtype,
            told: Sequence[Answers] = (), name: str = "answers") -> Answers:
        """Answers to the questions of every part, saved.

        ``questions(documents, *readers)`` gives a part's keys (uint64) and an entry of type
        ``sent`` to send along for each. Keys with the same upper half go to the same bucket.
        ``answer(entries)`` sees the entries of all parts in one bucket and returns an array of
        type ``kind``, one answer for each, and numbers that add up over buckets.
        """
        buckets, sent, kind = self.key_ranges, np.dtype(sent), np.dtype(kind)

        def send(documents: pa.Table, *readers: Callable) -> pa.Table:
            part = documents["part"][0].as_py()
            keys, entries = questions(documents, *readers)
            order, edges = _dealt(keys, buckets)
            entries = np.ascontiguousarray(entries[order], sent)
            full = np.flatnonzero(np.diff(edges))
            cells = [entries[edges[b]:edges[b + 1]].tobytes() for b in full]
            return pa.table({"part": pa.array([part] * len(full), pa.int64()),
                             "bucket": pa.array(full, pa.int32()),
                             "packed": pa.array(cells, pa.binary())})

        def reply(rows: pa.Table) -> pa.Table:
            cells = [np.frombuffer(x.as_buffer(), sent) for x in rows["packed"]]
            out, totals = answer(np.concatenate(cells))
            out = np.ascontiguousarray(out, kind)
            edges = np.cumsum([0, *map(len, cells)])
            packed = [out[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]
            return pa.table({"part": rows["part"], "bucket": rows["bucket"],
                             "packed": pa.array(packed, pa.binary()),
                             "totals": pa.array([totals] + [None] * (len(cells) - 1),
                                                pa.list_(pa.float64()))})

        asked = self.run(send, "part long, bucket int, packed binary", told)
        replies = asked.groupBy("bucket").applyInArrow(
            reply, "part long, bucket int, packed binary, totals array<double>")
        return Answers(save(replies, name), kind)


@dataclass(frozen=True)
class Answers:
    """What :meth:`Parts.ask` has found out: packed answers of type ``kind``."""

    frame: DataFrame
    kind: np.dtype

    def totals(self) -> list[float]:
        """The sums over all buckets of the numbers that came with the answers."""
        rows = (self.frame.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col"))
                .orderBy("pos").collect())
        return [r[1] for r in rows]


def _in_order(documents: pa.Table) -> pa.Table:
    return documents.sort_by("row")


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings the keys of each bucket together, and where each bucket starts."""
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    bucket = bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
    return (np.argsort(bucket, kind="stable"),
            np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))]))


def _reader(packed: pa.Table, kind: np.dtype, buckets: int) -> Callable[[np.ndarray], np.ndarray]:
    def read(keys: np.ndarray) -> np.ndarray:
        order, _ = _dealt(keys, buckets)
        cells = packed.sort_by("bucket")["packed"]
        out = np.zeros(len(keys), kind)
        if len(keys):
            out[order] = np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in cells])
        return out

    return read
