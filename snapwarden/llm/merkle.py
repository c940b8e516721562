"""A manifest of a dataset as a Merkle tree, with a proof for every record.

Each group of records (a source, say) has a tree of its own, and the roots of these trees are
the leaves of one more tree, whose root stands for the whole dataset. Whoever holds that root can
check any record with its proof alone: the digests beside its path to the root.

Method: pointer jumping. At first every inner node holds the digests beside it and points to its
parent. Then, again and again, each node takes over what the node it points to holds, and where
that one points to. This doubles the distance covered, so a tree of a billion leaves takes five
such self-joins. The leaves, most of all nodes, join only once, at the end.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwarden.llm.parts import save

#: So many neighbouring nodes share a parent; the last parent of a level may have fewer.
ARITY = 3

_TOP = "/"  # names the tree over all groups; a group's name is empty or begins with "="


def digest(*texts: Column) -> Column:
    """SHA-256 of the texts put together, as lower-case hex."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(*columns: str | Column) -> Column:
    """The digest of a record: each value with its length in UTF-8 bytes before it, so that no
    two records give the same text; a null counts as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                    for t in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof. Only the true leaf gives the true root."""
    return F.aggregate(proof, leaf, lambda own, beside: digest(beside["before"], own, beside["after"]))


def _placed(rows: DataFrame, group: str, *order: str) -> tuple[DataFrame, int]:
    """``rows`` with their ``place`` in their group, from 0, and the group's ``size``; and the
    size of the largest group.

    Rows are dealt to tasks by ranges of group and order, so a large group spans many tasks;
    a count for each task and group gives each task's first place.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = save(rows.repartitionByRange(tasks, group, *order)
                 .withColumn("task", F.spark_partition_id()), "placed")
    whole = Window.partitionBy(group)
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(group, "task").agg(F.count("*").alias("rows")).select(
        group, "task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"),
        F.sum("rows").over(whole).alias("size"))
    inside = F.row_number().over(Window.partitionBy(group, "task").orderBy(*order))
    placed = (dealt.withColumn("inside", inside).join(counts, [group, "task"])
              .withColumn("place", F.col("first") + F.col("inside") - 1)
              .drop("task", "inside", "first"))
    return placed, dealt.groupBy(group).count().agg(F.max("count")).first()[0] or 0


def _name(tree: str, level: int, place: Column) -> Column:
    return F.concat(tree, F.lit(f"/{level}/"), place.cast("string"))


def _siblings(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Runs of siblings, level by level from the leaves up, each with the ``id`` and ``digest``
    of its parent. ``nodes`` has ``tree``, ``size`` (nodes of the tree at this level, ``largest``
    at most), ``place``, ``id`` and ``digest``. A tree's only leaf is a run of its own and stays
    as it is.
    """
    levels, left = [], largest
    while True:
        place = F.floor(F.col("place") / ARITY).cast("long").alias("place")
        name = _name("tree", len(levels) + 1, F.col("place"))
        alone, first = F.col("size") == 1, F.col("members")[0]
        runs = (nodes.groupBy("tree", "size", place)
                .agg(F.sort_array(F.collect_list(F.struct("place", "id", "digest"))).alias("members"))
                .withColumn("id", F.when(alone, first["id"]).otherwise(name))
                .withColumn("digest", F.when(alone, first["digest"]).otherwise(
                    digest(F.array_join("members.digest", "")))))
        levels.append(save(runs, "siblings"))
        if left <= ARITY:
            return levels
        left = -(-left // ARITY)
        nodes = levels[-1].where(F.col("size") > ARITY).select(
            "tree", F.ceil(F.col("size") / ARITY).cast("long").alias("size"), "place", "id", "digest")


def _beside(members: Column, at: Column) -> Column:
    """The digests before and after the member at ``at`` (from 0)."""
    digests = members["digest"]
    return F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
                    F.array_join(F.slice(digests, at + 2, F.lit(ARITY)), "").alias("after"))


def _steps(levels: list[DataFrame], subroot: Column) -> list[DataFrame]:
    """Every member of the runs with its parent as ``up`` and the digests beside it."""
    return [runs.where("size > 1").select(F.col("id").alias("up"), "members",
                                          F.posexplode("members").alias("at", "own"))
            .select(F.col("own.id").alias("id"), "up",
                    F.array(_beside(F.col("members"), F.col("at"))).alias("path"),
                    subroot.alias("subroot")) for runs in levels]


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionAll, frames)


def _paths_to_root(steps: DataFrame, root: str, height: int) -> DataFrame:
    """``steps`` with each node's whole ``path`` to the root, by pointer jumping."""
    arrived, under_way = [steps.where(F.col("up") == root)], steps.where(F.col("up") != root)
    for _ in range(max(height - 1, 0).bit_length()):
        ahead = _union([*arrived, under_way]).select(
            F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"),
            F.col("subroot").alias("passed"))
        jumped = save(under_way.join(ahead, "up").select(
            "id", F.col("next").alias("up"), F.concat("path", "rest").alias("path"),
            F.coalesce("subroot", "passed").alias("subroot")), "jumps")
        arrived.append(jumped.where(F.col("up") == root))
        under_way = jumped.where(F.col("up") != root)
    return _union(arrived)


def manifest(records: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``records`` with the ``subroot`` of their group, the ``root`` of all, and their ``proof``:
    for each level from the leaf up, the digests ``before`` and ``after`` the node on its path.

    ``leaf`` names the column with each record's digest (see :func:`leaf_digest`). Within a group
    records follow ``order``, nulls first, and equal ones their digest. Groups follow the bytes of
    their names, the null group first. A level whose only node is left has no siblings to prove,
    so the proof of a lone record is empty. Columns named as the new ones are replaced. Records
    pass through shuffles: leave their texts out.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves, largest = _placed(records.select(
        named.alias("tree"), F.col(order).alias("key"),
        F.col(leaf).alias("digest"), F.struct("*").alias("record")), "tree", "key", "digest")
    leaves = leaves.withColumn("id", _name("tree", 0, F.col("place")))
    levels = _siblings(leaves.select("tree", "size", "place", "id", "digest"), largest)
    subroots = _union([runs.where(F.col("size") <= ARITY) for runs in levels]).select(
        F.lit(_TOP).alias("tree"), F.col("tree").alias("key"), "id", "digest")
    above = _siblings(*_placed(subroots, "tree", "key"))
    top = above[-1].select("id", "digest").first()
    root_id, root = top or (None, None)

    steps = (_steps(levels[1:], F.lit(None).cast("string")) + _steps(above[:1], F.col("own.digest"))
             + _steps(above[1:], F.lit(None).cast("string")))
    paths = _paths_to_root(save(_union(steps), "steps"), root_id, len(levels) + len(above))
    families = levels[0].select("id", "members").join(paths.drop("up"), "id", "left")

    alone = F.col("size") == 1
    parent = F.when(alone, F.col("id")).otherwise(
        _name("tree", 1, F.floor(F.col("place") / ARITY).cast("long")))
    path = F.coalesce("path", F.array().cast("array<struct<before: string, after: string>>"))
    beside = F.array(_beside(F.col("members"), (F.col("place") % ARITY).cast("int")))
    own = [c for c in records.columns if c not in ("subroot", "root", "proof")]
    return leaves.withColumn("id", parent).join(families, "id").select(
        *[F.col(f"record.`{c}`").alias(c) for c in own],
        F.coalesce("subroot", F.lit(root)).alias("subroot"), F.lit(root).cast("string").alias("root"),
        F.when(alone, path).otherwise(F.concat(beside, path)).alias("proof"))
