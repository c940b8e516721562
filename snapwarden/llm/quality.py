"""Scoring the quality of documents by co-training two views of them.

One classifier sees only how the text's words look, the other only the page's metadata and
layout. Over a few rounds both judge all unlabelled documents. Each hands the other a number of
those that it is sure of itself and the other is least sure of, and the other learns from them. So
a rare kind of page is taken up as soon as one view knows it. Both are then calibrated on labelled documents kept aside, and their
calibrated views are combined to score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwarden.llm.learning import (SAMPLE_ROWS, collect_terms, distinct_terms, held_out,
                                     logistic, sample_of, sums)
from snapwarden.llm.parts import with_columns_replaced
from snapwarden.llm.words import ALL_BYTES, hash_words, mix, text_bytes, word_shapes
from snapwarden.session import ship_package

TERMS = 1 << 16
ROUNDS = 4
#: In each round a view labels so many documents for the other at most. This bounds what is
#: learned from; all unlabelled documents are judged to choose them.
TAUGHT_ROWS = 1_200
SURE = 0.97
#: The choice is made in so many groups first, and then among those they chose.
GROUPS = 64

_COLUMNS = ["doc_id", "text", "lang", "source"]
View = tuple[np.ndarray, np.ndarray]


def text_view(batch: pa.RecordBatch) -> View:
    """Shapes of words and of neighbouring words, such as ``aa,`` or ``|``."""
    shapes, firsts = word_shapes(batch.column("text"))
    pairs = shapes.copy()
    pairs[1:] = mix(shapes[1:] + np.uint64(3) * shapes[:-1])
    both = (np.stack([shapes, pairs], 1).ravel() % np.uint64(TERMS)).astype(np.int64)
    return distinct_terms(both, firsts * 2, TERMS)


def metadata_view(batch: pa.RecordBatch) -> View:
    """Language, source, length, number of lines and mean line length, lengths by powers of 2."""
    data, at = text_bytes(batch.column("text"))
    size = np.diff(at)
    lines = np.diff(np.concatenate([[0], np.cumsum(data == 10)])[at]) + 1
    steps = [np.log2(size + 1), np.log2(lines) * 2, np.log2(size / lines + 1) * 2]
    named = [hash_texts([f"{c}={v}" for v in batch.column(c).to_pylist()])
             for c in ("lang", "source")]
    values = np.stack([*named, *[mix(s.astype(np.uint64) + np.uint64(1000 * k + 1))
                                 for k, s in enumerate(steps)]], 1)
    terms = (values.ravel() % np.uint64(TERMS)).astype(np.int64)
    return terms, np.arange(len(size) + 1) * values.shape[1]


def both_views(batch: pa.RecordBatch) -> View:
    """The terms of both views in one list; those of the metadata start at ``TERMS``."""
    (words, at), (page, page_at) = text_view(batch), metadata_view(batch)
    rows = np.arange(batch.num_rows)
    order = np.argsort(np.concatenate([np.repeat(rows, np.diff(at)),
                                       np.repeat(rows, np.diff(page_at))]), kind="stable")
    return np.concatenate([words, page + TERMS])[order], at + page_at


def apart(terms: np.ndarray, at: np.ndarray) -> list[View]:
    """What :func:`both_views` has put together."""
    views = []
    for k in range(2):
        mine = terms // TERMS == k
        views.append((terms[mine] - k * TERMS, np.concatenate([[0], np.cumsum(mine)])[at]))
    return views


def hash_texts(values: list[str]) -> np.ndarray:
    """A hash of each whole text, none of them empty; every byte reaches all bits."""
    return hash_words(*text_bytes(pa.array(values, pa.string())), ALL_BYTES)[0]


def rows_of(view: View, rows: np.ndarray) -> View:
    terms, at = view
    sizes = at[rows + 1] - at[rows]
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    return terms[np.repeat(at[rows] - firsts[:-1], sizes) + np.arange(firsts[-1])], firsts


def fit_linear(view: View, labels: np.ndarray, steps: int = 150, rate: float = 0.3,
               decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression over terms; the last one is the constant."""
    terms, at = view
    weights, seen = np.zeros(TERMS + 1), np.full(TERMS + 1, 1e-6)
    sizes = np.diff(at)
    for _ in range(steps):
        error = (logistic(logits(weights, view)) - labels) / max(len(labels), 1)
        slope = np.append(np.bincount(terms, np.repeat(error, sizes), TERMS), error.sum())
        slope[:-1] += decay * weights[:-1]
        seen += slope ** 2
        weights -= rate * slope / np.sqrt(seen)
    return weights


def logits(weights: np.ndarray, view: View) -> np.ndarray:
    return weights[-1] + sums(weights[view[0]], view[1])


@dataclass
class QualityModel:
    """Weights of both views, and how their logits combine: two factors and a constant."""

    views: list[np.ndarray]
    combine: np.ndarray

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        both = [logits(w, v(batch)) for w, v in
                zip(self.views, (text_view, metadata_view), strict=True)]
        return logistic(combined(self.combine, both))


def combined(weights: np.ndarray, both: list[np.ndarray]) -> np.ndarray:
    return weights[0] * np.clip(both[0], -9, 9) + weights[1] * np.clip(both[1], -9, 9) + weights[2]


def lessons(docs: DataFrame, labelled: DataFrame, models: list[np.ndarray], given: np.ndarray,
            bounds: tuple[int, int]) -> DataFrame:
    """Unlabelled documents for the views to learn from: ``doc_id`` and ``lesson``, the number of
    the view that is sure of it times 2, plus its label. Of each label there are as many as
    ``bounds`` says at most. Documents ``given`` before or held out are left out."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                run = batch.slice(low, 2000)
                ids = run.column("doc_id").to_numpy(zero_copy_only=False)
                sure = [logistic(logits(w, v(run))) for w, v in
                        zip(models, (text_view, metadata_view), strict=True)]
                for k in range(2):
                    for label, chance in enumerate((1 - sure[k], sure[k])):
                        rows = np.flatnonzero((chance >= SURE) & ~np.isin(ids, given))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[rows], pa.int64()),
                             pa.array(np.full(len(rows), 2 * k + label), pa.int32()),
                             pa.array(np.abs(sure[1 - k][rows] - 0.5))],
                            names=["doc_id", "lesson", "known"])

    sure = (docs.where(F.col("doc_id").isNotNull() & ~held_out())
            .mapInArrow(judge, "doc_id long, lesson int, known double")
            .join(labelled.select("doc_id"), "doc_id", "left_anti"))
    bound = F.when(F.col("lesson") % 2 == 1, bounds[1]).otherwise(bounds[0])
    for groups in (F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)), F.lit(0)):
        order = Window.partitionBy("lesson", groups).orderBy("known", F.xxhash64("doc_id"))
        sure = (sure.withColumn("place", F.row_number().over(order))
                .where(F.col("place") <= max(bounds)).where(F.col("place") <= bound))
    return sure.select("doc_id", "lesson")


def calibrated(models: list[np.ndarray], views: list[View], labels: np.ndarray) -> QualityModel:
    """How both views combine best on documents that neither has learned from."""
    both = [logits(m, v) for m, v in zip(models, views, strict=True)]
    weights = np.array([0.5, 0.5, 0.0])
    for _ in range(300):
        error = (logistic(combined(weights, both)) - labels) / max(len(labels), 1)
        weights -= 0.1 * np.array([*[(error * np.clip(b, -9, 9)).sum() for b in both],
                                   error.sum()])
    return QualityModel(models, np.append(np.maximum(weights[:2], 0), weights[2]))


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS,
          taught_rows: int = TAUGHT_ROWS) -> QualityModel:
    """Co-train on ``rows`` labelled documents at most and, in each round, ``taught_rows`` that
    each view labels for the other; none of them is held out. ``labels`` has ``doc_id`` and
    ``quality``; rows with a null in either are ignored."""
    spark, docs = docs.sparkSession, docs.select(*_COLUMNS)
    ship_package(spark)
    usable = labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality")
    terms, at, target = collect_terms(sample_of(docs, usable, rows), both_views, "quality")
    aside = np.arange(len(target)) % 5 == 0
    learn, kept = np.flatnonzero(~aside), np.flatnonzero(aside)
    views = apart(terms, at)
    known = [(rows_of(v, learn), target[learn]) for v in views]
    models = [fit_linear(*k) for k in known]
    share = target[learn].mean() if len(learn) else 0.5
    bounds = (round(taught_rows * (1 - share)), round(taught_rows * share))
    given = np.array([], np.int64)
    for _ in range(ROUNDS):
        chosen = lessons(docs, usable, models, given, bounds).collect()
        if not chosen:
            break
        given = np.union1d(given, [r.doc_id for r in chosen])
        named = spark.createDataFrame(chosen, "doc_id long, lesson int")
        terms, at, lesson = collect_terms(docs.join(F.broadcast(named), "doc_id"), both_views,
                                          "lesson")
        for k, view in enumerate(apart(terms, at)):
            told = np.flatnonzero(lesson // 2 == 1 - k)
            more, ((own, own_at), held) = rows_of(view, told), known[k]
            known[k] = ((np.concatenate([own, more[0]]),
                         np.concatenate([own_at, own_at[-1] + more[1][1:]])),
                        np.concatenate([held, lesson[told] % 2]))
        models = [fit_linear(*k) for k in known]
    return calibrated(models, [rows_of(v, kept) for v in views], target[kept])


def score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the quality of each, 0 to 1; a column of that name is replaced. Empty and
    null texts are judged by their metadata."""
    ship_package(docs.sparkSession)
    schema = with_columns_replaced(docs.schema, [], [T.StructField(column, T.DoubleType())])
    kept = schema.names[:-1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                run = batch.slice(low, 2000)
                yield pa.RecordBatch.from_arrays(
                    [*run.select(kept).columns, pa.array(model.scores(run))], names=schema.names)

    return docs.mapInArrow(add, schema)
