"""Finding passages of benchmark items in documents, even where some words were changed.

Method: spaced seeds. A seed is a mask over neighbouring words that ignores some positions, so
a changed word at an ignored position doesn't hide a match. Items and documents are hashed at
every word under each mask and joined on the hashes; around each hit the two word sequences are
laid over each other and compared, which decides.

Words are runs of letters and digits in lower case; in scripts written without spaces, such as
Chinese or Thai, each character is one. A document leaks an item if some stretch of ``WINDOW``
words in a row, or the whole item if shorter, agrees in at least ``AGREEMENT`` of its words. Of
items with few words, such as ``12 + 34``, the symbols between the words have to agree as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwarden.llm.words import LETTERS_AND_DIGITS, mix, word_hashes
from snapwarden.session import ship_package

#: Masks by the least number of words of the items that are looked up with them. Wherever the
#: changed words lie that ``AGREEMENT`` allows, at least one mask of the item's set misses them all.
MASKS = {12: ("1110111", "10110100011", "111000001011"), 8: ("11101", "110011"), 5: ("111", "1101")}
#: Items with fewer words than any mask is for are looked up by all their words.
FEW_WORDS = min(MASKS)
WINDOW = 20
AGREEMENT = 0.8
#: Items travel to the tasks in blocks of so many, each in a pass of its own.
BLOCK_ITEMS = 20_000
#: So many places or words are compared at once.
_AT_ONCE = 1 << 20

#: A character of a script without spaces, or else punctuation of such scripts.
_UNSPACED = (r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])|"
             r"[\x{3000}-\x{303F}\x{FF00}-\x{FF0F}\x{FF1A}-\x{FF20}]")

_FOUND = "doc_id long, item_id long, words long, agreeing long"


def _seeds(sizes: np.ndarray) -> list[tuple[list[int], np.ndarray]]:
    """Positions that count in each mask, and which items, given by their numbers of words, are
    looked up with it."""
    found = [([*range(n)], sizes == n) for n in range(1, FEW_WORDS) if (sizes == n).any()]
    most = np.inf
    for least, masks in MASKS.items():
        meant = (sizes >= least) & (sizes < most)
        found += [([k for k, c in enumerate(m) if c == "1"], meant) for m in masks if meant.any()]
        most = least
    return found


def _spaced(texts: pa.Array) -> pa.Array:
    """The texts with spaces around each character that is a word of its own."""
    return pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""),
                                      _UNSPACED, r" \1 ")


def _whole(text: str) -> re.Pattern:
    """Finds the text in others in lower case, whatever their white space; symbols before its
    first word and after its last one don't count."""
    parts = re.findall(r"\w+|[^\w\s]", re.sub(r"^\W+|\W+$", "", text.lower()))
    gaps = [r"\s+" if a[-1].isalnum() and b[0].isalnum() else r"\s*"
            for a, b in zip(parts, parts[1:], strict=False)]
    return re.compile(r"(?<!\w)" + "".join(
        re.escape(p) + g for p, g in zip(parts, [*gaps, ""], strict=False)) + r"(?!\w)")


def _runs(sizes: np.ndarray) -> Iterator[slice]:
    """Neighbouring entries whose sizes add up to about ``_AT_ONCE``, or a single larger one."""
    ends, low = np.cumsum(sizes), 0
    while low < len(sizes):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + _AT_ONCE, "right")))
        yield slice(low, high)
        low = high


def _hashes(words: np.ndarray, seed: list[int]) -> np.ndarray:
    n = max(0, len(words) - seed[-1])
    out = np.zeros(n, np.uint64)
    for k in seed:
        out += np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64)) * words[k:k + n]
    return mix(out)


class Items:
    """A block of benchmark items, indexed under every seed."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.ids = np.array([-1 if i is None else i for i in ids], np.int64)
        spaced = _spaced(pa.array(texts, pa.string()))
        self.words, self.firsts = word_hashes(spaced, LETTERS_AND_DIGITS)
        self.sizes, self.index = np.diff(self.firsts), []
        self.owner = np.repeat(np.arange(len(ids)), self.sizes)
        self.few = {k: _whole(spaced[k].as_py())
                    for k in np.flatnonzero((self.sizes > 0) & (self.sizes < FEW_WORDS)).tolist()}
        for seed, meant in _seeds(self.sizes):
            keys = _hashes(self.words, seed)
            owner = self.owner[:len(keys)]
            at = np.flatnonzero((owner == self.owner[seed[-1]:]) & meant[owner])
            order = at[np.argsort(keys[at], kind="stable")]
            sieve = np.zeros(1 << 22, bool)
            sieve[keys[order] >> np.uint64(42)] = True
            self.index.append((seed, keys[order], order, sieve))

    def find(self, texts: pa.Array) -> np.ndarray:
        """Row of the text, item, words compared and words that agree, for each leak."""
        spaced = _spaced(texts)
        words, firsts = word_hashes(spaced, LETTERS_AND_DIGITS)
        overlays = self._overlays(words, firsts)
        sizes = self.sizes[overlays[1]]
        found = np.concatenate([np.zeros((0, 4), np.int64), *[
            self._agreeing(words, firsts, *overlays[:, run]) for run in _runs(sizes)]])
        row, item, n, agreeing = found.T
        found = found[np.lexsort([n, agreeing, item, row])]
        found = found[(found[:, :2] != np.roll(found[:, :2], -1, 0)).any(1) |
                      (np.arange(len(found)) == len(found) - 1)]
        kept, last, text = np.ones(len(found), bool), -1, ""
        for k in np.flatnonzero(self.sizes[found[:, 1]] < FEW_WORDS):
            if found[k, 0] != last:
                last, text = found[k, 0], spaced[int(found[k, 0])].as_py().lower()
            kept[k] = self.few[int(found[k, 1])].search(text) is not None
        return found[kept]

    def _overlays(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Row, item and the text's word that lies over the item's first one, wherever they have
        a seed in common."""
        longest = int(self.sizes.max(initial=0))
        shape = (len(firsts), len(self.ids), len(words) + longest + 1)
        laid = [np.zeros(0, np.int64)]
        for seed, keys, places, sieve in self.index:
            own = _hashes(words, seed)
            hits = np.flatnonzero(sieve[own >> np.uint64(42)])
            lows, highs = (np.searchsorted(keys, own[hits], side) for side in ("left", "right"))
            for run in _runs(highs - lows):
                many = highs[run] - lows[run]
                at = np.repeat(hits[run], many)
                place = places[np.repeat(lows[run] - np.cumsum(many) + many, many) +
                               np.arange(len(at))]
                row = np.searchsorted(firsts, at, "right") - 1
                item = self.owner[place]
                key = np.ravel_multi_index(
                    (row, item, at - (place - self.firsts[item]) + longest), shape)
                laid.append(np.unique(key[at + seed[-1] < firsts[row + 1]]))
        row, item, shift = np.unravel_index(np.unique(np.concatenate(laid)), shape)
        return np.stack([row, item, shift - longest])

    def _agreeing(self, words: np.ndarray, firsts: np.ndarray, row: np.ndarray, item: np.ndarray,
                  shift: np.ndarray) -> np.ndarray:
        """Those overlays of which a stretch agrees well enough, as :meth:`find` returns them."""
        low = np.maximum(shift, firsts[row])
        n = np.minimum(shift + self.sizes[item], firsts[row + 1]) - low
        width = np.minimum(WINDOW, self.sizes[item])
        whole = n >= width
        row, item, shift, low, n, width = (x[whole] for x in (row, item, shift, low, n, width))
        if not len(n):
            return np.zeros((0, 4), np.int64)
        ends = np.cumsum(n)
        flat = np.arange(ends[-1])
        at = flat + np.repeat(low - ends + n, n)
        same = words[at] == self.words[at + np.repeat(self.firsts[item] - shift, n)]
        run = np.concatenate([[0], np.cumsum(same)])
        # A stretch cut off at the end agrees in no more words than the last whole one.
        stretches = run[np.minimum(flat + np.repeat(width, n), np.repeat(ends, n))] - run[:-1]
        leaks = np.maximum.reduceat(stretches, ends - n) >= AGREEMENT * width
        return np.stack([row, item, n, run[ends] - run[ends - n]], 1)[leaks]


def item_blocks(benchmark: DataFrame, rows: int = BLOCK_ITEMS) -> Iterator[Items]:
    """The benchmark in blocks of about ``rows`` items, each small enough for every task. Equal
    texts under several ids are searched once each; texts without any word match nothing."""
    blocks = -(-benchmark.count() // rows)
    for k in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        found = sorted(block.select("item_id", "text").distinct().collect(),
                       key=lambda r: (r[0] is None, r[0], r[1] or ""))
        yield Items([r[0] for r in found], [r[1] for r in found])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that it leaks: ``doc_id``, ``item_id``, the
    ``words`` compared and how many are ``agreeing``. An item without an id has -1."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for items in item_blocks(benchmark):
        found = found.unionAll(docs.mapInArrow(_finder(items), _FOUND))
    return found


def _finder(items: Items):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                run = batch.slice(low, 2000)
                rows = items.find(run.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [run.column("doc_id").take(pa.array(rows[:, 0])),
                     pa.array(items.ids[rows[:, 1]]), pa.array(rows[:, 2]), pa.array(rows[:, 3])],
                    names=["doc_id", "item_id", "words", "agreeing"])

    return find


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that leak an item: a filter in one pass over the texts for
    each block of items, without any join."""
    ship_package(docs.sparkSession)
    for items in item_blocks(benchmark):
        docs = docs.mapInArrow(_filter(items), docs.schema)
    return docs


def _filter(items: Items):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                run = batch.slice(low, 2000)
                kept = np.ones(run.num_rows, bool)
                kept[items.find(run.column("text"))[:, 0]] = False
                yield run.filter(pa.array(kept))

    return keep
