"""Mixing a corpus from its sources by target weights, in an order that keeps the shares even throughout."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read, saved
from tickerflow.operators.running import running_total

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
_SLOTS_AT_ONCE = 10_000


def _group(source: Column) -> Column:
    """The source as a key that is never null and sorts by code point, null last."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("~"))


def targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """``group, source_size, target`` for each source of ``sizes`` (``source``, ``size``).

    In code point order, null last, the sources take ``weights`` in turn and divide ``share``
    times all sizes by them.  No target goes above ``repeats`` times its source's size; what that
    leaves is divided among the others, until none is above.
    """
    totals = sizes.groupBy(_group(F.col("source")).alias("group")).agg(F.sum("size").alias("source_size"))
    ranked = running_total(totals.withColumn("all", F.lit(0)), "all", ["group"], F.lit(1).cast("long"))
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("upto") - 1) % len(weights)).cast("int"))
    totals = saved(ranked.select("group", "source_size", (F.col("source_size") * repeats).alias("most"), weight.alias("weight")), "mix-sources")
    words = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        given, free, now = totals.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if now == capped:
            break
        level, capped = (words - (given or 0)) / free if free else math.inf, now
    return totals.select("group", "source_size", F.least(F.col("most").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def even_step(n: int) -> int:
    """A step near n / golden ratio that visits all of n places, never leaving large gaps.

    Of the nearest such steps, the one whose continued fraction has the smallest largest term.
    """

    def largest_term(step: int) -> int:
        a, b, most = n, step, 0
        while b:
            most, a, b = max(most, a // b), b, a % b
        return most

    middle = round(n * (math.sqrt(5) - 1) / 2)
    near = [s for s in range(max(middle - 100, 1), min(middle + 101, n)) if math.gcd(s, n) == 1]
    return min(near, key=lambda s: (largest_term(s), abs(s - middle)), default=1)


def schedule(needs: DataFrame) -> DataFrame:
    """``group, block, turn``: when each of a source's ``needs`` (``group``, ``slots``) blocks is due.

    All sources' slots lie side by side on a ring, each source on an arc as long as its share.
    Golden-ratio steps around the ring visit every slot once, so in any stretch of turns each
    source comes up about as often as its share says.
    """
    arcs = saved(running_total(needs.withColumn("all", F.lit(0)), "all", ["group"], F.col("slots")), "mix-arcs")
    n = arcs.agg(F.max("total")).first()[0] or 0
    back = pow(even_step(n), -1, n) if n > 1 else 0
    pieces = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / _SLOTS_AT_ONCE)))
    parts = arcs.where("slots > 0").select("group", "slots", (F.col("upto") - F.col("slots")).alias("first"), pieces.alias("part"))
    start = F.col("part") * _SLOTS_AT_ONCE
    slot = F.explode(F.sequence(start, F.least(start + _SLOTS_AT_ONCE, "slots") - 1))
    slots = parts.repartition("group", "part").select("group", "first", slot.alias("slot"))
    place = (F.col("first") + F.col("slot")).cast("decimal(19,0)")
    turn = (place * F.lit(back).cast("decimal(19,0)") % F.lit(max(n, 1)).cast("decimal(19,0)")).cast("long")
    ranked = running_total(slots.select("group", turn.alias("turn")), "group", ["turn"], F.lit(1).cast("long"))
    return ranked.select("group", (F.col("upto") - 1).alias("block"), "turn")


def mixed(sizes: DataFrame, goals: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents: ``turn, place, row, start, length``, all in words.

    ``sizes`` has a different ``row`` for each document, its ``doc_id``, ``source`` and ``size``;
    ``goals`` comes from ``targets``.  Each source's documents are shuffled, laid end to end and
    repeated up to the target, then cut into blocks of 1,024 words (the last may be shorter).  A
    source's n-th block is read on its n-th turn in the schedule.  ``place`` orders a turn's pieces;
    ``start`` counts the document's words before the piece.

    The same documents give the same mix; rows alike in ``doc_id`` and ``size`` may change places.
    Documents without words are in no piece.  A table without words gives no rows.
    """
    goals = saved(goals.select("group", "source_size", F.floor("target").alias("words")), "mix-goals")
    turns = schedule(goals.select("group", F.ceil(F.col("words") / BLOCK_WORDS).alias("slots")))

    docs = sizes.where("size > 0").select("row", "doc_id", "size", _group(F.col("source")).alias("group"))
    laid = running_total(docs, "group", [F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size", "row"], F.col("size"))
    laid = laid.join(goals, "group").withColumn("from", F.col("upto") - F.col("size")).where("from < words")
    rounds = F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(words - 1 - from) div source_size")))
    laid = laid.select("*", rounds.alias("round")).withColumn("from", F.col("from") + F.col("round") * F.col("source_size"))
    laid = laid.withColumn("to", F.least(F.col("from") + F.col("size"), "words"))
    blocks = F.explode(F.sequence(F.expr(f"from div {BLOCK_WORDS}"), F.expr(f"(to - 1) div {BLOCK_WORDS}")))
    first = F.col("block") * BLOCK_WORDS
    begin = F.greatest("from", first)
    pieces = laid.select("*", blocks.alias("block")).select(
        "group",
        "block",
        "row",
        (begin - first).alias("place"),
        (begin - F.col("from")).alias("start"),
        (F.least("to", first + BLOCK_WORDS) - begin).alias("length"),
    )
    return pieces.join(turns, ["group", "block"]).select("turn", "place", "row", "start", "length")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each of the ``documents`` goes into a mix of one and a half times their words.

    Sources weigh 3, 1 and 2 in turn, and none is read more than twice.
    """
    docs = read(spark, tables, "documents").select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = saved(docs.withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    goals = saved(targets(sizes, (3, 1, 2), share=1.5, repeats=2), "mix-targets")
    taken = mixed(sizes, goals).groupBy("row").agg(F.sum("length").alias("taken"))
    return (
        sizes.withColumn("group", _group(F.col("source")))
        .join(goals, "group")
        .join(taken, "row", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )
