"""Removing passages that repeat word for word in an earlier document.

Method: fixed-block anchors. Every document is a reference: its words fall into blocks of half a
window that don't overlap. Every rolling window of that length, in all documents, is looked up
among the blocks. A passage of a whole window that two documents share holds a block of either,
so it can't be missed, and only windows around such a hit are compared in full. Neighbouring
windows that repeat join to maximal exact repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapwarden.llm.parts import Answers, Parts
from snapwarden.llm.words import text_bytes, window_hashes, window_starts, word_hashes, word_spans

WINDOW = 50
_WINDOW_AND_DOCUMENT = np.dtype([("window", np.uint64), ("doc", np.int64)])
_NO_ID = np.iinfo(np.int64).max


def _probes(docs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every rolling window of half the width: its first word, hash, and whether it is a block."""
    words, firsts = word_hashes(docs["text"])
    half = width // 2
    at = window_starts(firsts, half)
    owner = np.searchsorted(firsts, at, "right") - 1
    return at, window_hashes(words, half)[at], (at - firsts[owner]) % half == 0


def _is_anchor(sent: np.ndarray) -> tuple[np.ndarray, list[float]]:
    """Which probes hit a block other than themselves, or are a block that others hit. The
    lowest bit says whether a probe is a block; the rest is its hash."""
    keys = sent >> np.uint32(1)
    blocks = np.unique(keys[(sent & np.uint32(1)) == 1])
    if not len(blocks):
        return np.zeros(len(sent), np.uint8), []
    at = np.minimum(np.searchsorted(blocks, keys), len(blocks) - 1)
    at[blocks[at] != keys] = len(blocks)
    met = np.bincount(at, minlength=len(blocks) + 1) > 1
    met[-1] = False
    return met[at].astype(np.uint8), []


def _earlier(sent: np.ndarray) -> tuple[np.ndarray, list[float]]:
    """For each window and document sent: does a document with a smaller id have that window?"""
    order = np.argsort(sent["window"], kind="stable")
    windows, docs = sent["window"][order], sent["doc"][order]
    heads = np.flatnonzero(np.concatenate([[True], windows[1:] != windows[:-1]]))
    first = np.repeat(np.minimum.reduceat(docs, heads), np.diff(heads, append=len(docs)))
    out = np.empty(len(sent), np.uint8)
    out[order] = first < docs
    return out, []


def _candidates(docs: pa.Table, anchors, width: int) -> tuple[np.ndarray, ...]:
    """Windows around anchors: first word, owner's id, and for the distinct ones among them their
    hash, the smallest id that has them here, and which of them each window is."""
    at, keys, _ = _probes(docs, width)
    words, firsts = word_hashes(docs["text"])
    marks = np.zeros(int(firsts[-1]) + 1, np.int64)
    marks[at[anchors(keys).astype(bool)] + 1] = 1
    marks = np.cumsum(marks)
    starts = window_starts(firsts, width)
    starts = starts[marks[starts + width - width // 2 + 1] > marks[starts]]
    ids = docs["doc_id"].fill_null(_NO_ID).to_numpy()
    owner = ids[np.searchsorted(firsts, starts, "right") - 1]
    hashes, which = np.unique(window_hashes(words, width)[starts], return_inverse=True)
    first = np.full(len(hashes), _NO_ID)
    np.minimum.at(first, which, owner)
    return starts, owner, hashes, first, which


def find_anchors(parts: Parts, width: int) -> Answers:
    def ask(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, keys, is_block = _probes(docs, width)
        return keys, (keys.astype(np.uint32) & ~np.uint32(1)) | is_block.astype(np.uint32)

    return parts.ask(ask, np.uint32, _is_anchor, np.uint8, name="anchors")


def drop_repeats(docs: DataFrame, width: int = WINDOW, id_column: str = "doc_id",
                 text_column: str = "text", details: bool = True) -> DataFrame:
    """``docs`` with every word removed that a window of ``width`` words covers whose sequence
    also starts in a document with a smaller id. Windows are judged on the texts as given.

    Words are separated by ASCII white space and compared exactly. A text that loses words has
    the others joined by one space; any other text stays as it is, null included. Documents
    without an id come after all others. With ``details``, ``n_words``, ``n_removed`` and
    ``repeats`` (first word and number of words of each maximal repeat) follow, replacing
    columns of these names.
    """
    parts = Parts(docs, id_column, text_column)
    anchors = find_anchors(parts, width)

    def ask(part: pa.Table, told) -> tuple[np.ndarray, np.ndarray]:
        _, _, hashes, first, _ = _candidates(part, told, width)
        sent = np.empty(len(hashes), _WINDOW_AND_DOCUMENT)
        sent["window"], sent["doc"] = hashes, first
        return hashes, sent

    earlier = parts.ask(ask, _WINDOW_AND_DOCUMENT, _earlier, np.uint8, [anchors], name="windows")

    def remove(part: pa.Table, told_anchors, told_earlier) -> pa.Table:
        starts, owner, hashes, first, which = _candidates(part, told_anchors, width)
        repeated = starts[told_earlier(hashes).astype(bool)[which] | (owner > first[which])]
        return _without(part, repeated, width)

    rest = parts.table.schema["rest"].dataType.simpleString()
    kept = parts.run(remove, f"doc_id long, text string, rest {rest}, n_words long, "
                     "n_removed long, repeats array<struct<start: long, words: long>>",
                     [anchors, earlier], ["doc_id", "text", "rest"])
    return parts.restored(kept, *["n_words", "n_removed", "repeats"] * details)


def _without(part: pa.Table, repeated: np.ndarray, width: int) -> pa.Table:
    """The part's documents without the words of the repeated windows."""
    data, at = text_bytes(part["text"])
    begins, ends, firsts = word_spans(data, at)
    cover = np.zeros(len(begins) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + width, -1)
    gone = np.cumsum(cover[:-1]) > 0
    texts, lost = part["text"].to_pylist(), np.concatenate([[0], np.cumsum(gone)])
    removed = np.diff(lost[firsts])
    spans: list[list[dict[str, int]]] = [[] for _ in texts]
    whole = data.tobytes() if removed.any() else b""
    for k in np.flatnonzero(removed).tolist():
        low, high = firsts[k], firsts[k + 1]
        left = np.flatnonzero(~gone[low:high]) + low
        texts[k] = b" ".join([whole[a:b] for a, b in
                              zip(begins[left].tolist(), ends[left].tolist(), strict=True)]).decode()
        edges = np.flatnonzero(np.diff(gone[low:high].astype(np.int8), prepend=0, append=0))
        spans[k] = [{"start": a, "words": b - a} for a, b in edges.reshape(-1, 2).tolist()]
    return pa.table({
        "doc_id": part["doc_id"], "text": pa.array(texts, pa.string()), "rest": part["rest"],
        "n_words": pa.array(np.diff(firsts)), "n_removed": pa.array(removed),
        "repeats": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()),
                                                       ("words", pa.int64())])))})
