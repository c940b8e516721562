"""Scoring toxicity with a factorization machine over hashed terms.

A term is a word in lower case, or how it begins: insults are inflected, and their stems recur
where their forms don't. The score of a text is a logistic function of a weight for each of its terms plus, for each
pair of its terms, the inner product of their factors. The pairs catch what no sum of weights
can: an insult next to the mention of a group weighs more than either alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwarden.llm.learning import (SAMPLE_ROWS, collect_terms, distinct_terms, held_out,
                                     logistic, sample_of, sums)
from snapwarden.llm.parts import with_columns_replaced
from snapwarden.llm.words import LETTERS, mix, word_heads
from snapwarden.session import ship_package

TERMS = 1 << 18
FACTORS = 6
#: A term needs so many sampled documents to get a weight.
LEAST_DOCUMENTS = 5
#: And its share of toxic documents has to differ from the overall one by this much.
LEAST_CHI_SQUARE = 15.0
#: Of terms that don't tell by themselves, those of a telling pair get a weight too. They are looked
#: for among so many terms at most: the ones that most toxic documents of the sample hold.
PAIRED_TERMS = 4096
#: So many of them are paired with all others at once, and so many documents looked at, which
#: bounds the memory of the fit.
STRIP_TERMS, RUN_DOCUMENTS = 256, 1024
#: Expected number of pairs that would seem telling by accident.
ACCIDENTS = 0.01
#: Bytes of a word that make a term: its beginning, and so much that it is mostly whole.
HEADS = (4, 5, 12)
#: Documents with this score or more count as toxic.
THRESHOLD = 0.3


@dataclass
class FactorizationMachine:
    """``place`` maps a hashed term to its row in ``weights`` and ``factors``; row 0 is for
    terms without a weight."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1 for each text; an empty or null text gets the bias alone."""
        hashed, firsts = hashed_terms(texts)
        rows = self.place[hashed]
        known = np.concatenate([[0], np.cumsum(rows > 0)])[firsts]
        terms, at = distinct_terms(rows[rows > 0], known, len(self.weights))
        return logistic(self.raw(terms, at)[0])

    def raw(self, terms: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        factors = self.factors[terms]
        total = sums(factors, at)
        pairs = 0.5 * (total ** 2 - sums(factors ** 2, at)).sum(1)
        return self.bias + sums(self.weights[terms], at) + pairs, total


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The terms of each text, document by document."""
    found = []
    for length in HEADS:
        hashes, firsts = word_heads(texts, LETTERS, length)
        found.append(mix(hashes + np.uint64(length)) % np.uint64(TERMS))
    return np.stack(found, 1).ravel().astype(np.int64), firsts * len(HEADS)


def batch_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return distinct_terms(*hashed_terms(batch.column("text")), TERMS)


def runs(at: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Runs of documents: which documents, which terms, and each term's document in the run."""
    for low in range(0, len(at) - 1, RUN_DOCUMENTS):
        firsts = at[low:low + RUN_DOCUMENTS + 1]
        yield (slice(low, low + len(firsts) - 1), slice(firsts[0], firsts[-1]),
               np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)))


def holders(terms: np.ndarray, at: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many documents hold each term, and the sum of their labels."""
    held, hit = np.zeros(TERMS, np.int64), np.zeros(TERMS)
    for docs, found, doc in runs(at):
        held += np.bincount(terms[found], minlength=TERMS)
        hit += np.bincount(terms[found], labels[docs][doc], TERMS)
    return held, hit


def telling_terms(terms: np.ndarray, at: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Terms that enough documents hold and whose share of toxic documents is no accident."""
    held, hit = holders(terms, at, labels)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    off = (hit - held * share) ** 2 / np.maximum(held * share * (1 - share), 1e-9)
    return np.flatnonzero((held >= LEAST_DOCUMENTS) & (off >= LEAST_CHI_SQUARE))


def telling_pairs(terms: np.ndarray, at: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pairs of terms (two columns) whose documents are toxic more often than those of either
    term, by more than the number of pairs looked at would bring about by chance."""
    toxic = labels > 0
    held, hit = holders(terms, at, toxic)
    often = np.flatnonzero(hit >= LEAST_DOCUMENTS)
    often = np.sort(often[np.argsort(-hit[often], kind="stable")[:PAIRED_TERMS]])
    column = np.full(TERMS, -1, np.int32)
    column[often] = np.arange(len(often))
    share = hit[often] / held[often]
    pairs = [np.zeros((0, 2), np.int64)]
    for low in range(0, len(often), STRIP_TERMS):
        both, both_toxic = held_together(terms, at, toxic, column - low, len(often) - low)
        left, right = np.nonzero(np.triu(both_toxic >= LEAST_DOCUMENTS, 1))
        together, bad = (m[left, right].astype(float) for m in (both, both_toxic))
        left, right = left + low, right + low
        expected = np.clip(np.maximum(share[left], share[right]), labels.mean(), 1 - 1e-9)
        # Chernoff's bound on the chance of so many toxic documents at the expected share.
        seen, rest = bad / together, np.maximum(together - bad, 1e-9)
        surprise = bad * np.log(seen / expected) + rest * np.log(rest / together / (1 - expected))
        telling = (seen > expected) & (surprise >= np.log(len(often) ** 2 / 2 / ACCIDENTS))
        pairs.append(np.column_stack([often[left[telling]], often[right[telling]]]))
    return np.concatenate(pairs)


def held_together(terms: np.ndarray, at: np.ndarray, toxic: np.ndarray, column: np.ndarray,
                  columns: int) -> tuple[np.ndarray, np.ndarray]:
    """How many documents, and how many toxic ones, hold both a term of the first columns (a
    row each) and one of any column. Terms whose ``column`` is negative don't count."""
    rows = min(STRIP_TERMS, columns)
    both, both_toxic = (np.zeros((rows, columns), np.float32) for _ in range(2))
    for docs, found, doc in runs(at):
        place = column[terms[found]]
        used = place >= 0
        block = np.zeros((docs.stop - docs.start, columns), np.float32)
        block[doc[used], place[used]] = 1
        both += block[:, :rows].T @ block
        block = block[toxic[docs]]
        both_toxic += block[:, :rows].T @ block
    return both, both_toxic


def fit(terms: np.ndarray, at: np.ndarray, labels: np.ndarray, epochs: int = 12,
        batch: int = 128, rate: float = 0.1, decay: float = 3e-4) -> FactorizationMachine:
    """Fit by stochastic gradient steps scaled for each weight, with weights drawn to 0."""
    random = np.random.default_rng(11)
    place = np.zeros(TERMS, np.int32)
    common = np.union1d(telling_terms(terms, at, labels), telling_pairs(terms, at, labels))
    place[common] = np.arange(1, len(common) + 1)
    rows, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for docs, found, doc in runs(at):
        known = place[terms[found]]
        rows.append(known[known > 0])
        sizes.append(np.bincount(doc[known > 0], minlength=docs.stop - docs.start))
    rows, at, size = np.concatenate(rows), np.cumsum(np.concatenate(sizes)), len(common) + 1
    share = np.clip(labels.mean(), 0.001, 0.999) if len(labels) else 0.5
    model = FactorizationMachine(place, float(np.log(share / (1 - share))), np.zeros(size),
                                 random.normal(0, 0.01, (size, FACTORS)))
    seen = np.full((size, FACTORS + 1), 1e-4)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for low in range(0, len(order), batch):
            docs = order[low:low + batch]
            sizes = at[docs + 1] - at[docs]
            firsts = np.concatenate([[0], np.cumsum(sizes)])
            found = rows[np.repeat(at[docs] - firsts[:-1], sizes) + np.arange(firsts[-1])]
            raw, total = model.raw(found, firsts)
            error = np.repeat(logistic(raw) - labels[docs], sizes)
            slope = error[:, None] * (np.repeat(total, sizes, 0) - model.factors[found])
            used, spot = np.unique(found, return_inverse=True)
            step = np.stack([np.bincount(spot, error, len(used))] +
                            [np.bincount(spot, slope[:, k], len(used)) for k in range(FACTORS)], 1)
            now = np.column_stack([model.weights[used], model.factors[used]])
            step = step / len(docs) + decay * now
            seen[used] += step ** 2
            now -= rate * step / np.sqrt(seen[used])
            model.weights[used], model.factors[used] = now[:, 0], now[:, 1:]
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on ``rows`` labelled documents at most, none of them held out. ``labels`` has
    ``doc_id`` and ``toxic``; rows with a null in either are ignored."""
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic")
    sample = sample_of(docs.select("doc_id", "text"), usable, rows)
    return fit(*collect_terms(sample, batch_terms, "toxic"))


def score(docs: DataFrame, model: FactorizationMachine, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text; a column of that name is replaced."""
    ship_package(docs.sparkSession)
    schema = with_columns_replaced(docs.schema, [], [T.StructField(column, T.DoubleType())])
    kept = schema.names[:-1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                run = batch.slice(low, 2000)
                yield pa.RecordBatch.from_arrays(
                    [*run.select(kept).columns, pa.array(model.scores(run.column("text")))],
                    names=schema.names)

    return docs.mapInArrow(add, schema)
