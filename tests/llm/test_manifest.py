"""The Merkle manifest against a plain construction of the same trees."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from snapwarden.llm import merkle


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def fold(nodes, proofs):
    """``nodes``: digests with the records below them. Returns the root; fills in the proofs."""
    while len(nodes) > 1:
        parents = []
        for low in range(0, len(nodes), 3):
            run = nodes[low:low + 3]
            for k, (_, below) in enumerate(run):
                for record in below:
                    proofs[record].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            parents.append((sha(*[d for d, _ in run]), [r for _, below in run for r in below]))
        nodes = parents
    return nodes[0]


def expected(rows):
    """Per record (by its number) subroot, root and proof."""
    groups, proofs = defaultdict(list), defaultdict(list)
    for k, (key, group, text) in enumerate(rows):
        groups[group].append((key is not None, key or 0, leaf_of(key, group, text), k))
    subroots = [fold([(d, [k]) for *_, d, k in sorted(groups[g])], proofs)
                for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    within = {k: d for d, below in subroots for k in below}
    root = fold(subroots, proofs)[0]
    return {k: (within[k], root, proofs[k]) for k in within}


def manifest_of(spark, rows):
    made = [(key, group, text, k, "old") for k, (key, group, text) in enumerate(rows)]
    records = (spark.createDataFrame(made, "key long, source string, text string, size int, root string")
               .repartition(3).withColumn("leaf", merkle.leaf_digest("key", "source", "text")))
    return merkle.manifest(records, "source", "key")


# Made-up records: a large group, groups of 1 to 4, a null and an empty name, names that only
# bytes put in order, null and repeated keys, texts of any kind.
ROWS = [(k * 7 % 101, "large", f"text {k}\n") for k in range(100)] + [
    (1, None, "x"), (2, "", None), (3, "é", ""), (4, "z", "é"), (5, "z", "日本"), (6, "Z", "a" * 9999),
    (None, "z", "n"), (None, "z", "m"), (5, "z", "other"), (8, "😀", "1:a"), (9, "～", "-")]


def test_proofs_equal_those_of_a_plain_construction(spark):
    got = {r["size"]: (r["subroot"], r["root"], [tuple(s) for s in r["proof"]])
           for r in manifest_of(spark, ROWS).collect()}
    assert got == expected(ROWS)


def test_only_changed_records_fail(spark):
    folded = merkle.folded(merkle.leaf_digest("key", "source", F.regexp_replace("text", "\n", "")),
                           F.col("proof"))
    rows = manifest_of(spark, ROWS).select("text", (folded == F.col("root")).alias("same")).collect()
    assert {r["text"] for r in rows if not r["same"]} == {t for _, _, t in ROWS if t and "\n" in t}


def test_equal_records_both_hold(spark):
    rows = manifest_of(spark, [(1, "a", "x"), (1, "a", "x")]).withColumn(
        "again", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(rows) == 2 and all(r["again"] == r["root"] for r in rows)


@pytest.mark.parametrize("size", [0, 1])
def test_tiny_tables(spark, size):
    rows = manifest_of(spark, [(1, "a", "x")][:size]).collect()
    assert [(r["root"], r["subroot"], r["proof"]) for r in rows] == [(leaf_of(1, "a", "x"),) * 2 + ([],)] * size


def test_columns_are_kept_and_replaced(spark):
    assert manifest_of(spark, ROWS[:3]).columns == [
        "key", "source", "text", "size", "leaf", "subroot", "root", "proof"]
