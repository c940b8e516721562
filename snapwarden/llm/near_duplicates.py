"""Grouping documents whose sets of word shingles are nearly equal.

Two documents link when their sets' Jaccard similarity reaches the threshold; linked documents,
directly or through others, form a group. Method: a join on rare-first prefixes. Every set is
put into one global order, rarest shingles first. Sets that reach the threshold share a shingle
in a short prefix of that order, so only documents that meet there are compared, and only while

- their sizes allow the similarity (length filter),
- enough shingles follow the first shared one (positional filter),
- the counts of their shingles in ranges of hashes don't differ too much (suffix filter), and
- no chain of links connects them yet.

Equal sets count once, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwarden.llm.components import components
from snapwarden.llm.parts import Parts, save
from snapwarden.llm.words import LOWER, mix, window_hashes, window_starts, word_hashes

#: More sets than this that hang together are compared in blocks of this size, by several tasks.
BLOCK_SETS = 4096
_RANGES = 16

_SETS = ("part long, row long, doc_id long, n_shingles long, fingerprint binary, "
         "prefix array<long>, places array<int>, shingles binary")


def shingle_sets(texts: pa.ChunkedArray, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, as sorted hashes. A text with fewer words is one shingle."""
    hashes, firsts = word_hashes(texts, LOWER)
    windows = window_hashes(hashes, words)
    for low, high in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if high - low >= words:
            yield np.unique(windows[low:high - words + 1])
        elif high > low:
            yield window_hashes(hashes[low:high], high - low) + np.uint64(high - low)
        else:
            yield np.zeros(0, np.uint64)


def _rarity(sent: np.ndarray) -> tuple[np.ndarray, list[float]]:
    """0 for a shingle of one document, else the number of binary digits of its documents."""
    _, which, counts = np.unique(sent, return_inverse=True, return_counts=True)
    return np.where(counts > 1, np.frexp(counts)[1], 0).astype(np.uint8)[which], []


def _compare(sets: pa.Table, percent: int) -> pa.Table:
    """Links between the sets that connect all those which links connect."""
    sets = sets.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    n, node = sets["n_shingles"].to_numpy(), sets["node"].to_numpy()
    block = sets["block"].to_numpy()
    two_blocks = block.min() != block.max() if len(block) else False
    hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in sets["shingles"]]
    everything, local = np.unique(np.concatenate(hashes), return_inverse=True)
    edges = np.concatenate([[0], np.cumsum(n)])
    sketches = np.stack([np.bincount((h >> np.uint64(60)).astype(np.int64), minlength=_RANGES)
                         for h in hashes])
    prefixes, places = sets["prefix"].to_pylist(), sets["places"].to_pylist()
    met: dict[int, list[tuple[int, int]]] = {}
    root, present, links = np.arange(len(n)), np.zeros(len(everything), bool), []
    for x, (prefix, place) in enumerate(zip(prefixes, places, strict=True)):
        found = [(y, at, own) for key, own in zip(prefix, place, strict=True)
                 for y, at in met.get(key, ())]
        for key, own in zip(prefix, place, strict=True):
            met.setdefault(key, []).append((x, own))
        if not found:
            continue
        y, at, own = np.array(found).T
        y, first = np.unique(y, return_index=True)  # their first shared shingle
        at, own = at[first], own[first]
        need = -(-percent * (n[x] + n[y]) // (100 + percent))
        ok = (100 * n[y] >= percent * n[x]) & (root[y] != root[x])
        ok &= np.minimum(n[x] - own, n[y] - at) >= need
        ok &= np.abs(sketches[y] - sketches[x]).sum(1) <= n[x] + n[y] - 2 * need
        if two_blocks:
            ok &= block[y] != block[x]
        y, need = y[ok], need[ok]
        if not len(y):
            continue
        mine = local[edges[x]:edges[x + 1]]
        present[mine] = True
        starts = np.concatenate([[0], np.cumsum(n[y])])
        theirs = local[np.repeat(edges[y] - starts[:-1], n[y]) + np.arange(starts[-1])]
        shared = np.add.reduceat(present[theirs].astype(np.int64), starts[:-1])
        present[mine] = False
        for k in y[shared >= need].tolist():
            if root[k] != root[x]:
                links.append((node[x], node[k]))
                root[root == root[k]] = root[x]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """A row for each document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    in its group, itself included; ``part`` and ``row`` name the row, and one row of each group
    is ``first``.

    Documents link when 100 times the shared shingles reach ``percent`` times all shingles of
    both. Shingles are ``words`` words in lower case (A-Z only). A text with fewer words is one
    shingle; a null or empty one has none and links with nothing. Ids may be null or repeat.
    """
    return _groups(Parts(docs.select("doc_id", "text")), words, percent)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest
    id. Every other column stays as it is."""
    parts = Parts(docs)
    return parts.only(_groups(parts, words, percent).where("first"))


def _groups(parts: Parts, words: int, percent: int) -> DataFrame:
    def ask(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([*shingle_sets(part["text"], words), np.zeros(0, np.uint64)])
        return keys, keys.astype(np.uint32)

    rarity = parts.ask(ask, np.uint32, _rarity, np.uint8, name="rarity")

    def describe(part: pa.Table, told) -> pa.Table:
        sets = [*shingle_sets(part["text"], words)]
        rare = told(np.concatenate([*sets, np.zeros(0, np.uint64)]))
        seen, rows, end = set(), [], 0
        for keys in sets:
            n, own = len(keys), rare[end:end + len(keys)]
            end += n
            both = np.array([keys.sum(), mix(keys + np.uint64(n)).sum()], np.uint64).tobytes()
            prefix = n - -(-percent * n // 100) + 1
            alone = n - np.count_nonzero(own)  # these come first and meet nothing
            if not n or alone >= prefix or both in seen:
                rows.append((n, both, None, None, None))
                continue
            seen.add(both)
            at = np.lexsort([keys, own])[alone:prefix]
            rows.append((n, both, keys[at].view(np.int64), np.arange(alone, prefix), keys.tobytes()))
        columns = [*zip(*rows, strict=True)]
        return pa.table({
            "part": part["part"], "row": part["row"], "doc_id": part["doc_id"],
            "n_shingles": pa.array(columns[0], pa.int64()),
            "fingerprint": pa.array(columns[1], pa.binary()),
            "prefix": pa.array(columns[2], pa.list_(pa.int64())),
            "places": pa.array(columns[3], pa.list_(pa.int32())),
            "shingles": pa.array(columns[4], pa.binary())})

    sets = save(parts.run(describe, _SETS, [rarity]), "sets")
    nodes = save(sets.where(F.col("shingles").isNotNull()).groupBy("fingerprint").agg(
        F.min("row").alias("node"),
        F.min_by(F.struct("n_shingles", "prefix", "places", "shingles"), "row").alias("set"))
        .select("fingerprint", "node", "set.*"), "nodes")
    near = components(_links(nodes, percent, int(parts.key_ranges)))
    named = (nodes.select("fingerprint", "node").join(near, "node", "left")
             .select("fingerprint", F.coalesce("root", "node").alias("root")))
    rows = (sets.select("part", "row", "doc_id", "n_shingles", "fingerprint")
            .join(named, "fingerprint", "left")
            # Rows that link with nothing get a root of their own, so they spread over tasks.
            .withColumn("root", F.when(F.col("n_shingles") > 0, F.col("root")))
            .withColumn("root", F.coalesce("root", -1 - F.col("row"))))
    best = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    # Saved, so that the join below shuffles both sides anew and Spark can split a large group.
    firsts = save(rows.where("root >= 0").groupBy("root").agg(F.min(best).alias("best")).select(
        "root", F.col("best.doc_id").alias("least"), F.col("best.row").alias("kept")), "firsts")
    return rows.join(firsts, "root", "left").select(
        "part", "row", "doc_id", "n_shingles",
        F.when(F.col("root") < 0, F.col("doc_id")).otherwise(F.col("least"))
        .alias("component_id"),
        (F.coalesce("kept", "row") == F.col("row")).alias("first"))


def _links(nodes: DataFrame, percent: int, bins: int) -> DataFrame:
    """Links between distinct sets. Sets that hang together by their prefixes are compared in
    one task, or in a task for each pair of blocks if they are many."""
    meets = nodes.select("node", F.explode("prefix").alias("key"))
    hubs = meets.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("sets"))
    together = components(meets.join(hubs.where("sets > 1"), "key").select(
        F.col("node").alias("a"), F.col("hub").alias("b")))
    sizes = together.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = (nodes.drop("fingerprint").join(together.join(sizes, "root"), "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("bin", F.when(F.col("blocks") > 1, F.col("root")).otherwise(
                  -1 - F.pmod(F.xxhash64("root"), F.lit(bins)))))
    return (placed.groupBy("bin", F.least("block", "other").alias("low"),
                           F.greatest("block", "other").alias("high"))
            .applyInArrow(lambda sets: _compare(sets, percent), "a long, b long"))
