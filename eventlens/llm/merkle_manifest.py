"""A manifest that proves each row of a dataset: hash trees, one per group, under a common root.

The leaves of a group are cut into superblocks of consecutive ones. The tops of these, few as they are, give
the nodes outside every superblock that its leaves' proofs need. Leaves and those outer nodes then meet by
superblock, where the tree below is built, proofs are joined and received rows are folded up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import materialize, ship_package

#: Levels of the tree within a superblock, which has two to that power leaves.
HEIGHT = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself, or a dash for NULL."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def levels(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes and as many levels above them; every two neighbours, or a last one alone, get a parent."""
    made = [nodes]
    for _ in range(height):
        made.append([digest(*made[-1][k:k + 2]) for k in range(0, len(made[-1]), 2)])
    return made


def proof(made: list[list[str]], at: int) -> list[str]:
    """The siblings on the way up, each after ``<`` if it comes before the path or ``>`` if after; empty if none."""
    steps = []
    for level in made[:-1]:
        beside = at ^ 1
        steps.append(("<" if beside < at else ">") + level[beside] if beside < len(level) else "")
        at >>= 1
    return steps


def fold(leaf: str, steps: Sequence[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in steps:
        leaf = digest(step[1:], leaf) if step[:1] == "<" else digest(leaf, step[1:])
    return leaf


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows with ``at``, their place in their ``tree`` by ``order``, and ``n``, the tree's size.

    Rows are sorted over all tasks by range, so a tree that holds most of them is spread out; places follow
    from the number of rows of each tree in each task.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = materialize(dealt.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    runs = dealt.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "_part", (F.sum("_size").over(tree.orderBy("_part")) - F.col("_size") - F.col("_first")).alias("_shift"),
                       F.sum("_size").over(tree).alias("n"))
    return dealt.join(runs, ["tree", "_part"]).withColumn("at", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _built(nodes: pd.DataFrame, height: int) -> list[list[str]]:
    """The levels of one superblock of ``at, n, digest`` rows, which get sorted in place."""
    nodes.sort_values("at", inplace=True, ignore_index=True)
    return levels(nodes["digest"].tolist(), min(height, (int(nodes["n"][0]) - 1).bit_length()))


def _superblock(height: int) -> Column:
    return F.shiftright("at", height).alias("superblock")


def tops(nodes: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``tree, at, n, digest`` of the top of each superblock: a smaller tree with the same root."""
    def reduce(nodes: pd.DataFrame) -> pd.DataFrame:
        top, first = _built(nodes, height)[-1][0], nodes.iloc[0]
        return pd.DataFrame([(first["tree"], int(first["at"]) >> height, (int(first["n"]) - 1 >> height) + 1, top)], columns=["tree", "at", "n", "digest"])

    return nodes.select("tree", "at", "n", "digest").groupBy("tree", _superblock(height)).applyInPandas(reduce, "tree string, at long, n long, digest string")


def prove(nodes: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``tree, at, steps, root``: the proof of each of ``tree, at, n, digest``, up to the root of its tree."""
    schema = "tree string, at long, steps array<string>, root string"
    nodes = materialize(nodes)
    several = (nodes.agg(F.max("n")).first()[0] or 0) > 1 << height
    outer = prove(tops(nodes, height), height) if several else nodes.sparkSession.createDataFrame([], schema)

    def join(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        made = _built(nodes, height)
        above, root = (list(outer["steps"][0]), outer["root"][0]) if len(outer) else ([], made[-1][0])
        return pd.DataFrame({"tree": nodes["tree"], "at": nodes["at"], "steps": [proof(made, k) + above for k in range(len(nodes))], "root": root})

    return nodes.groupBy("tree", _superblock(height)).cogroup(outer.groupBy("tree", F.col("at").alias("superblock"))).applyInPandas(join, schema)


def manifest(docs: DataFrame, received: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS, group: str = "lang",
             with_steps: bool = False, height: int = HEIGHT) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``docs``.

    The first of ``fields`` is the id that orders the rows of a ``group``; groups are ordered by their names'
    UTF-8 bytes. In both NULL comes first. ``received`` names, for fields that may have changed on the way,
    the columns with the values received: ``folded_root`` is where the received row and the original proof
    lead, and ``verified`` whether that is the root. ``with_steps`` adds the proof itself, as ``fold`` takes it.

    Rows with the same id are ordered by digest, and repeated rows are leaves of their own. Other columns are
    ignored; an empty table has no manifest.
    """
    ship_package(docs.sparkSession)
    received = received or {}
    own, got = [F.col(f"`{c}`") for c in fields], [F.col(f"`{received.get(c, c)}`") for c in fields]
    changed = F.lit(False)
    for a, b in zip(own, got):
        changed = changed if a is b else changed | ~a.eqNullSafe(b)
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"), own[0].alias("doc_id"),
                         row_digest(own).alias("digest"), F.when(changed, row_digest(got)).alias("changed"))
    # Dealing rows out by range reads them twice; texts are hashed once.
    leaves = materialize(numbered(materialize(leaves), ["doc_id", "digest"]))

    inner = materialize(prove(tops(leaves, height), height))
    subroots = inner.filter("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    subroots = materialize(numbered(subroots, ["name"]))
    whole = subroots.join(prove(subroots.select("tree", "at", "n", "digest"), height), ["tree", "at"])
    outer = inner.withColumnRenamed("root", "subroot").join(whole.select(F.col("name").alias("tree"), F.col("steps").alias("further"), "root"), "tree")
    outer = outer.select("tree", "at", F.concat("steps", "further").alias("steps"), "subroot", "root")

    def finish(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        made, above, root = _built(leaves, height), list(outer["steps"][0]), outer["root"][0]
        steps = [proof(made, k) + above for k in range(len(leaves))]
        folded = [fold(changed or leaf, way) for leaf, changed, way in zip(leaves["digest"], leaves["changed"], steps)]
        out = pd.DataFrame({"doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": outer["subroot"][0], "root": root,
                            "proof_sha256": [digest(*(step[1:] for step in way)) for way in steps], "folded_root": folded, "verified": [f == root for f in folded]})
        return out.assign(steps=steps) if with_steps else out

    kind = docs.schema[fields[0]].dataType.simpleString()
    schema = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return leaves.groupBy("tree", _superblock(height)).cogroup(outer.groupBy("tree", F.col("at").alias("superblock"))).applyInPandas(
        finish, schema + ", steps array<string>" * with_steps)
