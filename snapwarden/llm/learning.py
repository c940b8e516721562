"""What the classifiers share: which labelled documents they learn from, and how a sample of
hashed terms reaches the fit."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwarden.session import ship_package

#: A classifier is fitted on so many labelled documents at most, chosen by a hash of their id.
SAMPLE_ROWS = 12_000

Terms = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def held_out(id_column: str = "doc_id") -> Column:
    """Documents that no classifier learns from, about a quarter of all, by their id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(4))
                      == 2, F.lit(False))


def sample_of(docs: DataFrame, ids: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents named in ``ids`` (with ``doc_id`` and other columns), ``rows`` at most.

    The ids are sampled before the join, so what is broadcast has a fixed bound. Of an id that
    is listed repeatedly, one row counts.
    """
    chosen = (ids.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.join(F.broadcast(chosen), "doc_id")


def collect_terms(docs: DataFrame, terms: Terms,
                  label: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms of sampled documents in a row, where each document's start, and the labels."""
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, at = terms(batch)
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()),
                                             pa.array(found, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, batch.column(label).cast(pa.float64())],
                names=["doc_id", "terms", "label"])

    table = docs.mapInArrow(rows, "doc_id long, terms array<int>, label double").toArrow()
    table = table.sort_by("doc_id")  # the fit doesn't depend on the order of arrival
    lists = table["terms"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    sizes = np.diff(np.asarray(lists.offsets, np.int64))
    return (np.asarray(lists.flatten()), np.concatenate([[0], np.cumsum(sizes)]),
            table["label"].to_numpy())


def distinct_terms(terms: np.ndarray, firsts: np.ndarray,
                   size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct terms (numbers below ``size``), and where they start."""
    doc = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    keys = np.unique(doc * size + terms)
    return keys % size, np.searchsorted(keys, np.arange(len(firsts)) * size)


def sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of each document's values (rows of ``values``); 0 for one without any."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, 0, np.float64)])
    return total[firsts[1:]] - total[firsts[:-1]]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
