"""A tamper-proof manifest: hash trees over documents, with a proof for each.

Every document is a leaf, and every run of neighbouring nodes becomes one hash,
level by level, until one root stands for the whole data set. With its proof, the
hashes beside its way to the root, a document can be checked alone.

Leaves are dealt out in blocks of neighbours. First each block is reduced to its
top, and the tops likewise, until one node is left. Then the way down: the nodes
outside a block that its leaves need are the same for all of them, so each block
meets one row with these. The task that has both builds the block's own nodes,
puts the proofs together and folds them. A block has a fixed size, so no task
depends on how many documents a language has.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.ordering import numbered
from stockroom.llm.tables import stored, text_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    """SHA-256 of a text in hexadecimal digits."""
    return sha256(text.encode()).hexdigest()


def height(size: int, fanout: int) -> int:
    """Levels above ``size`` nodes until one is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // fanout), levels + 1
    return levels


def levels_above(nodes: list[str], levels: int, fanout: int) -> list[list[str]]:
    """The nodes and the levels above them; a run at the end may be shorter."""
    rows = [nodes]
    for _ in range(levels):
        below = rows[-1]
        rows.append([digest("".join(below[i : i + fanout])) for i in range(0, len(below), fanout)])
    return rows


def ways_up(nodes: list[str], levels: int, fanout: int, outer: str) -> list[str]:
    """The way from each node to the root, given the one from the block's top.

    A way is made of steps with a blank after each. A step is what the next hash
    is taken of, with ``*`` in the node's own place.
    """
    ways = [outer]
    for row in reversed(levels_above(nodes, levels, fanout)[:-1]):
        steps = []
        for i in range(len(row)):
            start = i - i % fanout
            steps.append("".join(row[start:i]) + "*" + "".join(row[i + 1 : start + fanout]) + " ")
        ways = [step + ways[i // fanout] for i, step in enumerate(steps)]
    return ways


def fold(leaf: str, way: str) -> str:
    """The root that a leaf and its way up lead to."""
    for step in way.split():
        leaf = digest(step.replace("*", leaf))
    return leaf


def climb(nodes: DataFrame, fanout: int, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of these, up to one node per tree.

    ``nodes`` has ``tree``, ``pos`` (from 0), ``size`` (nodes of the tree) and ``node``.
    """

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        rise = min(levels, height(size, fanout))
        node = levels_above(block.sort_values("pos")["node"].tolist(), rise, fanout)[-1][0]
        return pd.DataFrame([(*key, -(-size // fanout**levels), node)])

    tables = [nodes]
    while (tables[-1].agg(F.max("size")).first()[0] or 0) > 1:
        blocks = tables[-1].select("tree", "pos", "size", "node").groupBy("tree", block_of("pos", fanout, levels))
        tops = blocks.applyInPandas(top, "tree long, pos long, size long, node string")
        tables.append(stored(tops, "tree-tops"))
    return tables


def block_of(pos: str, fanout: int, levels: int) -> Column:
    """Number of the block that a position lies in."""
    return F.floor(F.col(pos) / fanout**levels).alias("block")


def descend(tables: list[DataFrame], outer: DataFrame, fanout: int, levels: int) -> DataFrame:
    """The ways up from the nodes of the first table, given those from the tops of the last one.

    ``tables`` are neighbours among those of ``climb``; without any, ``outer`` is
    returned. It has ``tree``, ``pos``, ``way``, ``subroot`` and ``root``.
    """

    def ways(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("pos"), above.iloc[0]
        rise = min(levels, height(int(block["size"].iloc[0]), fanout))
        way = ways_up(block["node"].tolist(), rise, fanout, above["way"])
        return pd.DataFrame(
            {"tree": block["tree"], "pos": block["pos"], "way": way, "subroot": above["subroot"], "root": above["root"]}
        )

    for nodes in reversed(tables):
        blocks = nodes.groupBy("tree", block_of("pos", fanout, levels))
        outer = blocks.cogroup(outer.groupBy("tree", "pos")).applyInPandas(ways, outer.schema)
    return outer


def proven_leaves(leaves: DataFrame, fanout: int = 2, levels: int = 10) -> DataFrame:
    """Trees over ``leaves``, and a check of what is presented for each leaf.

    ``leaves`` has ``lang`` (the leaf's tree), ``doc_id`` (its order there), ``leaf``
    (its hash) and ``presented``, the hash to be checked in its place, or null for
    the leaf itself. Null languages are a tree of their own, before the others;
    null ids come first. Rows that share an id are leaves of their own, ordered by
    their hashes. Runs have ``fanout`` nodes, blocks as many levels as ``levels``.

    Returns per leaf ``doc_id``, ``leaf``, ``subroot`` (its tree's), ``root``,
    ``proof_sha256`` (hash of its proof), ``folded_root`` (where the presented hash
    leads) and ``verified``. Without leaves there are no rows.
    """
    rows = numbered(leaves.select("lang", "doc_id", "leaf", "presented"), "lang", "doc_id", "leaf", "presented")
    trees = rows.groupBy(F.col("lang").alias("name")).agg(
        F.min("position").alias("tree"), F.count(F.lit(1)).alias("size")
    )
    rows = rows.join(trees, F.col("lang").eqNullSafe(F.col("name"))).select(
        "tree",
        (F.col("position") - F.col("tree")).alias("pos"),
        "size",
        F.col("leaf").alias("node"),
        "presented",
        F.col("doc_id").cast("string"),  # pandas would make fractions of numbers with nulls
    )
    tables = climb(rows, fanout, levels)

    subroots = numbered(tables[-1].select("tree", F.col("node")), "tree")
    upper = subroots.select(
        F.lit(-1).cast("long").alias("tree"),
        F.col("position").alias("pos"),
        F.lit(subroots.count()).cast("long").alias("size"),
        "node",
    )
    upper_tables = climb(upper, fanout, levels)
    node, none = F.col("node"), F.lit("")
    outer = upper_tables[-1].select("tree", "pos", none.alias("way"), node.alias("subroot"), node.alias("root"))
    outer = descend(upper_tables[:-1], outer, fanout, levels)
    above = outer.select(F.col("pos").alias("position"), "way", "root").join(subroots, "position")
    above = above.select("tree", F.lit(0).cast("long").alias("pos"), "way", node.alias("subroot"), "root")

    def proven(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("pos"), above.iloc[0]
        rise = min(levels, height(int(block["size"].iloc[0]), fanout))
        ways = ways_up(block["node"].tolist(), rise, fanout, above["way"])
        shown = block["presented"].where(block["presented"].notna(), block["node"])
        return pd.DataFrame(
            {
                "doc_id": block["doc_id"],
                "leaf": block["node"],
                "subroot": above["subroot"],
                "root": above["root"],
                "proof_sha256": [digest(way.replace("*", "").replace(" ", "")) for way in ways],
                "folded_root": list(map(fold, shown, ways)),
            }
        )

    blocks = rows.groupBy("tree", block_of("pos", fanout, levels))
    found = blocks.cogroup(descend(tables[1:-1], above, fanout, levels).groupBy("tree", "pos")).applyInPandas(
        proven, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    own_id = F.col("doc_id").cast(leaves.schema["doc_id"].dataType).alias("doc_id")
    return found.select(own_id, *found.columns[1:], (F.col("folded_root") == F.col("root")).alias("verified"))


def record_hash(fields: dict[str, Column]) -> Column:
    """Hash of a record: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    text = lambda c: c.cast("string")
    parts = [F.coalesce(F.concat(F.octet_length(text(c)), F.lit(":"), text(c)), F.lit("-")) for c in fields.values()]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def document_proofs(spark: SparkSession, location: str) -> DataFrame:
    """Manifest of the documents table, tried out on a seventh of it that was tampered with.

    Tampering adds 1 to ``n_chars``, which must break exactly these proofs.
    """
    docs = text_table(spark, location, "documents")
    fields = {name: F.col(name) for name in FIELDS}
    tampered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    changed = record_hash(fields | {"n_chars": F.col("n_chars") + 1})
    leaves = docs.select(
        "lang", "doc_id", record_hash(fields).alias("leaf"), F.when(tampered, changed).alias("presented")
    )
    return proven_leaves(stored(leaves, "leaves"))
