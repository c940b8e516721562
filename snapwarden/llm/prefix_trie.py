"""The trie of conversations that begin alike.

Each distinct beginning of a conversation, turn by turn, is a node. Conversations that share it
are its members; what they share has to be processed only once.

Method: conversations are sorted by the digests of their turns, so those that begin alike are
neighbours, and the number of turns that two neighbours share is an edge between them. A
union-find takes the edges from the deepest up. Each merge of components creates a branching node.
Every task builds the forest of its own stretch of the order. Nodes on the paths to its first and
last conversation may go on in the next stretch; only these are merged across tasks, by adding up
what each task has counted.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwarden.llm.parts import save
from snapwarden.session import ship_package

#: A stretch of the sorted conversations has about so many turns, which bounds a task's memory.
TURNS_IN_A_STRETCH = 500_000
#: Ids of conversations that end at one node travel in texts of so many ids.
IDS_IN_A_TEXT = 50_000

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_NODES = ("stretch int, depth long, key binary, above binary, conv_id long, parent_conv_id long, "
          "n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string, "
          "ends array<string>")
_DIGEST = 16


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's turns as one ``path`` of digests, and the sizes of their texts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    told = turns.select(F.col("conv_id").cast("long"), F.struct(
        F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.octet_length(text).cast("long").alias("size")).alias("turn"))
    silent = conversations.select(F.col("conv_id").cast("long"),
                                  F.lit(None).cast(told.schema["turn"].dataType).alias("turn"))
    ordered = (told.unionAll(silent).where(F.col("conv_id").isNotNull()).groupBy("conv_id")
               .agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                          F.col("turns.size").alias("sizes"))


def _stretches(sequences: DataFrame) -> DataFrame:
    """The conversations in the order of their paths, dealt to stretches; equal ones by id."""
    turns = sequences.agg(F.sum(F.size("sizes"))).first()[0] or 0
    least = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = sequences.repartitionByRange(max(least, turns // TURNS_IN_A_STRETCH), "path", "conv_id")
    return save(dealt.withColumn("stretch", F.spark_partition_id()), "stretches")


def shared_turns(paths: list[bytes]) -> np.ndarray:
    """How many turns each path shares with the one before it (0 for the first)."""
    out = np.zeros(len(paths), np.int64)
    for k in range(1, len(paths)):
        a, b = paths[k - 1], paths[k]
        n = min(len(a), len(b)) // _DIGEST * _DIGEST
        if a[:n] == b[:n]:
            out[k] = n // _DIGEST
        elif a[:_DIGEST] == b[:_DIGEST]:
            differs = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
            out[k] = differs.argmax() // _DIGEST
    return out


def merge_deepest_first(lengths: list[int], shared: np.ndarray, ids: list[int]) -> np.ndarray:
    """The forest over distinct, sorted sequences as chains of nodes with the same members.

    A row for each chain: first and last sequence below it, the depth above its first node and
    that of its last node, the smallest of the members' ids, the number of children of its last
    node, and the row of the chain that it hangs from (-1 for the root's).
    """
    count = len(lengths)
    leader, last, depth, least = [*range(count)], [*range(count)], [*lengths], [*ids]
    children, hanging = [0] * count, [[] for _ in range(count)]
    chains: list[list[int]] = []

    def find(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    def close(x: int, above: int) -> int:
        for chain in hanging[x]:
            chains[chain][6] = len(chains)
        chains.append([x, last[x], above, depth[x], least[x], children[x], -1])
        return len(chains) - 1

    for right in (np.argsort(-shared[1:], kind="stable") + 1).tolist():
        at = int(shared[right])
        a, b = find(right - 1), find(right)
        for x in (a, b):
            if depth[x] > at:
                hanging[x], children[x], depth[x] = [close(x, at)], 1, at
        leader[b], last[a], least[a] = a, last[b], min(least[a], least[b])
        children[a] += children[b]
        fewer, more = sorted((hanging[a], hanging[b]), key=len)
        more.extend(fewer)
        hanging[a], hanging[b] = more, []
    close(0, -1)
    return np.array(chains, np.int64)


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of each beginning of the path, from no turn up to ``depth`` turns."""
    state, keys = hashlib.sha256(), []
    for at in range(0, depth * _DIGEST + 1, _DIGEST):
        state.update(path[max(at - _DIGEST, 0):at])
        keys.append(state.digest())
    return keys


def _forest(rows: pa.Table, beside: pa.Table) -> pa.Table:
    """All nodes of one stretch. Those that go on in another one have a ``key``, and the children
    of such nodes have it as ``above``."""
    rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    paths, ids = rows["path"].to_pylist(), rows["conv_id"].to_numpy()
    heads = [k for k in range(len(paths)) if not k or paths[k] != paths[k - 1]]
    runs = np.array([*heads, len(paths)])
    paths = [paths[k] for k in heads]
    sizes = rows["sizes"].combine_chunks().take(pa.array(heads))
    before, after = (beside[c][0].as_py() for c in ("before", "after"))

    length = np.array([len(p) // _DIGEST for p in paths])
    shared = shared_turns(paths)
    left = -1 if before is None else int(shared_turns([before, paths[0]])[1])
    right = -1 if after is None else int(shared_turns([paths[-1], after])[1])
    is_leaf = np.append(shared[1:], right) < length

    # Bytes in the first turns of each sequence, and of turns that the one before doesn't share.
    at = np.concatenate([[0], np.cumsum(length)])
    read = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy(zero_copy_only=False))]).astype(np.int64)
    whole = read[at[1:]] - read[at[:-1]]
    fresh = whole - (read[at[:-1] + shared] - read[at[:-1]])
    leaves_to, fresh_to, whole_to = (np.concatenate([[0], np.cumsum(x)]) for x in (
        is_leaf, fresh, whole * np.diff(runs)))

    chains = merge_deepest_first(length.tolist(), shared, ids[runs[:-1]].tolist())
    steps = chains[:, 3] - chains[:, 2]
    chain = np.repeat(np.arange(len(chains)), steps)
    first, last, above, bottom, least, children, parent = chains[chain].T
    depth = above + 1 + np.arange(len(chain)) - np.repeat(np.cumsum(steps) - steps, steps)
    members = runs[last + 1] - runs[first]
    top = np.maximum(depth - 1, 0)
    known = np.where(first == 0, np.maximum(top, left), top)  # turns that count elsewhere
    saved = (whole_to[last + 1] - whole_to[first] - members * (read[at[first] + top] - read[at[first]])
             - (fresh_to[last + 1] - fresh_to[first + 1])
             - (read[at[first + 1]] - read[at[first] + known]))
    children = np.where(depth < bottom, 1, children) - ((first == 0) & (depth < left))
    same = depth > above + 1  # the parent is in the same chain, and so has the same members
    up_first, up_last, up_id = (np.where(same, own, chains[parent, c])
                                for own, c in ((first, 0), (last, 1), (least, 4)))

    keys, aboves = np.full(len(chain), None), np.full(len(chain), None)
    end = len(paths) - 1
    for path, reach, here, up_here in ((paths[0], left, first == 0, up_first == 0),
                                       (paths[end], right, last == end, up_last == end)):
        names = np.array(_prefix_keys(path, max(reach, 0)), object)
        goes_on = here & (depth <= reach)
        keys[goes_on] = names[depth[goes_on]]
        up_goes_on = up_here & (depth > 0) & (depth - 1 <= reach)
        aboves[up_goes_on] = names[depth[up_goes_on] - 1]

    digests, ends = np.full(len(chain), _digest([])), np.full(len(chain), None)
    for k in np.flatnonzero(depth == length[first]).tolist():
        own = ids[runs[first[k]]:runs[first[k] + 1]].tolist()
        if keys[k] is None:
            digests[k] = _digest([",".join(map(str, own))])
        else:
            ends[k] = [",".join(map(str, own[low:low + IDS_IN_A_TEXT]))
                       for low in range(0, len(own), IDS_IN_A_TEXT)]
    return pa.table([
        pa.array(np.full(len(chain), beside["stretch"][0].as_py(), np.int32)), pa.array(depth),
        pa.array(keys, pa.binary()), pa.array(aboves, pa.binary()), pa.array(least),
        pa.array(up_id, mask=depth == 0), pa.array(members), pa.array(children),
        pa.array(leaves_to[last + 1] - leaves_to[first]), pa.array(saved),
        pa.array(digests, pa.string()), pa.array(ends, pa.list_(pa.string()))],
        [field.split()[0] for field in _NODES.split(", ")])


def _digest(texts: Iterable[str]) -> str:
    """SHA-256 of the texts joined by commas, without joining them."""
    state, comma = hashlib.sha256(), b""
    for text in texts:
        state.update(comma + text.encode())
        comma = b","
    return state.hexdigest()


def _end_digests(open_nodes: DataFrame) -> DataFrame:
    """``ends_sha256`` for the ``key`` of each node at which conversations of several stretches
    end. A node's texts pass through one task, in order and one at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("key", "text")),
                                                        strict=True))
        for key, own in itertools.groupby(rows, lambda row: row[0]):
            yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [_digest(t for _, t in own)]})

    texts = open_nodes.select("key", "stretch", F.posexplode("ends").alias("at", "text"))
    return (texts.repartition("key").sortWithinPartitions("key", "stretch", "at")
            .select("key", "text").mapInArrow(run, "key binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns, that of no turn included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by number, null
    first, then by role; a null role or text counts as empty. ``conversations`` (with ``conv_id``)
    may name some that have no turns: they are members of the root. Rows without a conversation's
    id are ignored. Columns:

    - ``conv_id``: the smallest id among its members, the conversations that begin like this;
    - ``depth``: its number of turns; ``parent_conv_id``: its parent's ``conv_id``;
    - ``n_convs``, ``n_children``: members, and different ways in which they go on;
    - ``n_leaves``: nodes below it (or itself) after which no conversation goes on;
    - ``saved_bytes``: bytes of text, from this turn on, that need not be processed again;
    - ``ends_sha256``: digest of the ids of the conversations that end here, in ascending order
      and joined by commas.

    A conversation's digests are kept in one row, 24 bytes for each turn; texts are read once.
    """
    ship_package(turns.sparkSession)
    silent = (turns.where("false") if conversations is None else conversations).select("conv_id")
    rows = _stretches(save(_sequences(turns, silent), "sequences"))
    order = Window.orderBy("stretch")  # over one row for each stretch
    beside = rows.groupBy("stretch").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "stretch", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    nodes = save(rows.groupBy("stretch").cogroup(beside.groupBy("stretch")).applyInArrow(_forest, _NODES),
                 "nodes")

    parts = nodes.where("key is not null")
    merged = save(parts.groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("above").alias("above"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in _COUNTS]), "merged")
    own, ids = [F.col(c) for c in ("depth", *_COUNTS, "ends_sha256")], merged.select("key", "conv_id")
    across = (merged.join(ids.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id")),
                          "above", "left")
              .join(_end_digests(parts), "key", "left")
              .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_digest([])))))
    # Each stretch learns the ids of its own open nodes, so a node with many children is no hot key.
    told = parts.select("stretch", "key").join(ids, "key").select(
        "stretch", F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    inside = nodes.where("key is null")
    below = inside.where("above is not null").drop("parent_conv_id").join(told, ["stretch", "above"])
    return functools.reduce(DataFrame.unionAll, [
        part.select("conv_id", "parent_conv_id", *own)
        for part in (inside.where("above is null"), below, across)])
