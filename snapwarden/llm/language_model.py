"""Scoring texts with an n-gram model that the same corpus trains.

Method: a weighted backoff automaton. Each word seen in training is a state, reached by reading
it. Its arcs are the words that have followed it; each arc carries a smoothed log-probability.
Where a state has no arc for the next word, its failure arc leads, at a cost, to the root, whose
arcs are all words with their overall probabilities. One pass over a text from left to right
follows these arcs and adds up what they carry.

The model grows with the corpus and is never in one place. A task asks for the arcs that its own
texts take: first for the counts of their words, then for those of their word pairs. A pair's
probability mixes its share after the first word with the second word's overall probability. How
much the first part weighs depends on how often the first word was seen: it is the share of
pairs after words as frequent as it that occur more than once (after Good and Turing).
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwarden.llm.learning import sums
from snapwarden.llm.parts import Parts
from snapwarden.llm.words import LOWER, mix, word_hashes

#: Added to every count, and to that of words never seen, taken together as one.
ADDED = 0.1
#: Documents whose id has a CRC-32 divisible by this are held out of training.
HELD_OUT = 10

_END = np.uint64(0x243F6A8885A308D3)
_CLASSES = 64
_WORDS = np.dtype([("word", "<u8"), ("count", "<i8")])
_PAIRS = np.dtype([("pair", "<u4"), ("more", "u1"), ("state", "u1")])  # state: class, training
_SCORES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("held_out", T.BooleanType()),
    *[T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known")],
    *[T.StructField(c, T.DoubleType()) for c in ("base_score", "score")]])


def is_held_out(doc_id: int | None) -> bool:
    """A document without an id is never learned from."""
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % HELD_OUT == 0


class _Tokens:
    """A part's tokens: the words of each text and one end, which is also the state in which the
    next text starts."""

    def __init__(self, part: pa.Table):
        words, firsts = word_hashes(part["text"], LOWER)
        self.tokens = np.insert(words, firsts[1:], _END)
        self.firsts = firsts + np.arange(len(firsts))
        self.held_out = np.array([is_held_out(d) for d in part["doc_id"].to_pylist()], bool)
        self.training = np.repeat(~self.held_out, np.diff(self.firsts))
        self.words, self.which = np.unique(self.tokens, return_inverse=True)

    def pairs(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Counts of each token and of the one before it, and the pairs that may have an arc."""
        own = counts[self.which]
        before = np.concatenate([counts[np.searchsorted(self.words, _END)][None], own[:-1]])
        previous = np.concatenate([[_END], self.tokens[:-1]])
        known = np.flatnonzero((own > 0) & (before > 0))
        return own, before, known, mix(previous[known] * np.uint64(3) + self.tokens[known])


def _add_words(sent: np.ndarray) -> tuple[np.ndarray, list[float]]:
    words, which = np.unique(sent["word"], return_inverse=True)
    counts = np.zeros(len(words), np.int64)
    np.add.at(counts, which, sent["count"])
    return counts[which], [float(counts.sum()), float(np.count_nonzero(counts))]


def _add_pairs(sent: np.ndarray) -> tuple[np.ndarray, list[float]]:
    """Counts in training; by class of the first word, all pairs there and those met once."""
    keys = sent["pair"].astype(np.uint64) << np.uint64(8) | sent["more"]
    training, state = sent["state"] >> 7 == 1, sent["state"] & 127
    _, which = np.unique(keys, return_inverse=True)
    counts = np.bincount(which, training)[which]
    every = np.bincount(state[training], minlength=_CLASSES)
    once = np.bincount(state[training & (counts == 1)], minlength=_CLASSES)
    return counts, [*every.astype(float).tolist(), *once.astype(float).tolist()]


def score(docs: DataFrame) -> DataFrame:
    """Train on all documents that aren't held out and score every whole text.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (those seen in training), ``base_score`` (log10 probability by
    single words) and ``score`` (by the automaton), and as ``train_tokens`` the size of the
    training text. A null or empty text is an end alone. Without training text every word is
    as likely as any other.
    """
    parts = Parts(docs.select("doc_id", "text"))

    def ask_words(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        t = _Tokens(part)
        sent = np.empty(len(t.words), _WORDS)
        sent["word"], sent["count"] = t.words, np.bincount(t.which, t.training, len(t.words))
        return t.words, sent

    words = parts.ask(ask_words, _WORDS, _add_words, np.int64, name="words")

    def ask_pairs(part: pa.Table, told_words) -> tuple[np.ndarray, np.ndarray]:
        t = _Tokens(part)
        _, before, known, keys = t.pairs(told_words(t.words))
        sent = np.empty(len(keys), _PAIRS)
        sent["pair"], sent["more"] = keys.astype(np.uint32), (keys >> np.uint64(56)).astype(np.uint8)
        sent["state"] = np.frexp(before[known])[1] | t.training[known].astype(np.int32) << 7
        return keys, sent

    pairs = parts.ask(ask_pairs, _PAIRS, _add_pairs, np.float32, [words], name="pairs")
    total, distinct = words.totals() or [0.0, 0.0]
    by_class = np.array(pairs.totals() or [0.0] * 2 * _CLASSES)
    stays = 1 - by_class[_CLASSES:] / np.maximum(by_class[:_CLASSES], 1)

    def walk(part: pa.Table, told_words, told_pairs) -> pa.Table:
        t = _Tokens(part)
        own, before, known, keys = t.pairs(told_words(t.words))
        root = (own + ADDED) / (total + ADDED * (distinct + 1))
        trust = np.where(before > 0, stays[np.frexp(before)[1]], 0.0)
        arcs = (1 - trust) * root  # by the failure arc
        arcs[known] += trust[known] * told_pairs(keys) / before[known]
        return pa.table({
            "doc_id": part["doc_id"], "held_out": pa.array(t.held_out),
            "n_tokens": pa.array(np.diff(t.firsts)),
            "n_known": pa.array(sums((own > 0).astype(float), t.firsts).astype(np.int64)),
            "base_score": pa.array(sums(np.log10(root), t.firsts)),
            "score": pa.array(sums(np.log10(np.maximum(arcs, 1e-300)), t.firsts))})

    return parts.run(walk, _SCORES, [words, pairs]).withColumn(
        "train_tokens", F.lit(int(total)).cast("long"))
