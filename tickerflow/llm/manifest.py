"""A Merkle manifest: one digest for a whole dataset, and for each row a proof that it belongs to it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read, saved
from tickerflow.operators.running import running_total

RUN = 3  # neighbours that share a parent
LEVELS = 6  # levels of parents within a block
BLOCK = RUN**LEVELS

_STEPS = "array<struct<before: string, after: string>>"


def field(value: Column) -> Column:
    """A value as digests take it: byte count, colon, text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda h, step: F.sha2(F.concat(step["before"], h, step["after"]), 256))


def with_paths(rows: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to rows that have a digest in the column ``leaf``.

    The rows of one ``group`` (null is one too) stand in the order of ``order``, then of
    their digest.  Every three neighbours, or what is left at the end, become the SHA-256 of
    their joined digests, until one digest remains: the group's ``subroot``.  The subroots,
    null group first, lead to ``root`` in the same way.  ``path`` holds per level the joined
    digests before and after the row's own; ``folded`` follows it.

    A node's place, written in base 3, names its parents.  Within blocks of 729 nodes, one
    digit after the other is grouped away and children are nested in their parent, so that a
    block ends as one row; the digests of blocks are nodes of the next tier.  On the way back
    each block hands its nodes their paths.  No row holds more than one block, so a group may
    hold any share of all rows.

    Repeated rows are leaves of their own.  A table without rows gives none.
    """
    node = F.struct(F.col(leaf).alias("h"), F.struct(*rows.columns).alias("item"))
    nodes = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"), node.alias("node"))
    groups = _tiers(_placed(nodes, [f"node.item.{c}" for c in order] + ["node.h"]))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.struct("node.h", F.struct("tree").alias("item")).alias("node"))
    top = _tiers(_placed(subroots, ["node.item.tree"]))

    above = F.struct(F.array().cast(_STEPS).alias("steps"), F.array("node.h").alias("tops"))
    known = _handed_down(top, top[-1].select("tree", "block", above.alias("above")))
    above = F.struct("above.steps", F.concat(F.array("h"), "above.tops").alias("tops"))
    known = _handed_down(groups, known.select("item.tree", F.lit(0).cast("long").alias("block"), above.alias("above")))
    return known.select(
        "item.*", F.col("above.tops")[0].alias("subroot"), F.col("above.tops")[1].alias("root"), F.col("above.steps").alias("path")
    )


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with their place in their tree, from 0, and the tree's number of nodes."""
    ranked = running_total(nodes, "tree", [F.col(c) for c in order], F.lit(1).cast("long"))
    return ranked.select("tree", (F.col("upto") - 1).alias("place"), F.col("total").alias("size"), "node")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all nodes, then those of the blocks' digests, until each tree is one block."""
    tiers = []
    while True:
        tiers.append(saved(_rolled_up(nodes), "manifest-blocks"))
        if (tiers[-1].agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return tiers
        node = F.struct("node.h", F.struct("block").alias("item"))
        size = F.ceil(F.col("size") / BLOCK)
        nodes = tiers[-1].select("tree", F.col("block").alias("place"), size.alias("size"), node.alias("node"))


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block, its nodes nested level by level."""
    digits = [f"digit{i}" for i in range(LEVELS)]
    rows = nodes.select(
        "tree", "size", F.expr(f"place div {BLOCK}").alias("block"), *[F.expr(f"place div {RUN**i} % {RUN}").alias(d) for i, d in enumerate(digits)], "node"
    ).repartition("tree", "block")
    for i, digit in enumerate(digits):
        children = F.sort_array(F.collect_list(F.struct(digit, "node")))
        rows = rows.groupBy("tree", "size", "block", *digits[i + 1 :]).agg(children.alias("children"))
        joined = F.array_join(F.transform("children", lambda c: c["node"]["h"]), "")
        # A tree's last digest has no parent, however many levels the block still has.
        h = F.when(F.col("size") > RUN**i, F.sha2(joined, 256)).otherwise(joined)
        rows = rows.withColumn("node", F.struct(h.alias("h"), F.transform("children", lambda c: c["node"]).alias("children"))).drop("children")
    return rows


def _handed_down(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first tier's nodes (``item``, ``h``) with what lies ``above`` them, given that of the last tier's blocks."""
    for blocks in reversed(tiers):
        # Blocks meet what lies above them by grouping both, one row of each per block.
        both = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block")
        rows = both.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "node", "above")])
        nodes = F.array(F.struct("node", F.col("above.steps").alias("steps")))
        for i in reversed(range(LEVELS)):
            nodes = F.flatten(F.transform(nodes, _children_at(i)))
        rows = rows.select("tree", F.col("above.tops").alias("tops"), F.inline(nodes))
        rows = rows.select("tree", "node.item", "node.h", F.struct("steps", "tops").alias("above"))
        above = rows.select("tree", "item.block", "above") if blocks is not tiers[0] else rows
    return above


def _children_at(level: int) -> Callable[[Column], Column]:
    """From a node above ``level`` to its children, each with the steps from it to the root."""
    digests = lambda part: F.array_join(F.transform(part, lambda c: c["h"]), "")

    def children_of(node: Column) -> Column:
        children = node["node"]["children"]

        def child(c: Column, i: Column) -> Column:
            step = F.struct(digests(F.slice(children, F.lit(1), i)).alias("before"), digests(F.slice(children, i + 2, F.lit(RUN))).alias("after"))
            # There is no step where the tree already ended in one digest.
            steps = F.when(F.col("size") > RUN**level, F.concat(F.array(step), node["steps"])).otherwise(node["steps"])
            return F.struct(c.alias("node"), steps.alias("steps"))

        return F.transform(children, child)

    return children_of


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Digests and proofs of all ``documents``, and a check of each against a copy with some line ends lost.

    In the copy, documents whose id has an even CRC-32 lack their line feeds.  ``folded_root`` is
    the root that the copy's document leads to along the original's path.
    """
    docs = read(spark, tables, "documents")
    text = F.col("text")
    leaf = lambda body: F.sha2(F.concat(*[field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], field(body)), 256)
    changed = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & text.contains("\n")
    leaves = docs.select("doc_id", "source", leaf(text).alias("leaf"), F.when(changed, leaf(F.translate(text, "\n", ""))).alias("copy"))
    proven = with_paths(leaves, "source", ["doc_id"], "leaf")
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.coalesce("copy", "leaf"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
