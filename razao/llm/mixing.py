"""Mixing the sources of a corpus to target weights by block apportionment.

Every source gets a target number of words.  The mix is dealt in blocks of
equally many words: Sainte-Laguë apportionment gives each source, and then
each shard of a source, a whole number of blocks by the highest quotients
``weight / (seats + 1/2)``.  A source's last block may be a part of one, so
that every source meets its target to the word, and what a shard cannot hold
goes to the source's other shards.  A shard fills its words from its documents
in a seeded order and starts over when they run out, so small sources are
repeated and large ones are cut.

Only a table of sizes is shuffled, never the texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from razao.llm.words import word_count
from razao.session import work_dir

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCKS = 100_000
SHARDS = 64
SHARD_BLOCKS = 16   # a source with fewer blocks is one shard


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of one row per source with its ``source_size``.

    Sources in code point order, null last, take the weights in turn.  A
    target stops at ``max_repeats`` times the source's size and the excess is
    shared again by weight.  With the sources sorted by size per weight, the
    level at which no target is above its limit is the largest of the levels
    found after each source has been set aside as full.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("fullness", "position")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("position") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_repeats
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(before), F.lit(0))
    return (sources
            .withColumn("position", F.row_number().over(order) - 1)
            .withColumn("weight", weight.cast("double"))
            .withColumn("fullness", limit / F.col("weight"))
            .withColumn("level", F.greatest(left, F.lit(0)) / open_weight)
            .withColumn("target", F.least(limit.cast("double"),
                                          F.max("level").over(everything) * F.col("weight")))
            .select("key", "source_size", "target"))


def _candidate_seats(weight: Column, total: Column, seats: Column, parties: Column) -> Column:
    """Seat numbers among which the ``seats`` highest quotients surely lie.

    At the divisor ``total / (seats + parties / 2)`` rounding gives away at
    least ``seats`` seats, and at most ``parties`` more than that.
    """
    last = F.floor(weight * (seats + parties / 2) / total - 0.5 + 1e-9)
    return F.when((weight > 0) & (last >= 0), F.sequence(F.lit(0), last.cast("int")))


def _quotient(weight: Column) -> Column:
    return weight / (F.col("seat") + 0.5)


def apportion(parties: DataFrame, seats: int) -> DataFrame:
    """Give ``seats`` seats to parties (``key``, ``target``) by highest quotients."""
    total, count = parties.agg(F.sum("target"), F.count("*")).first()
    if not total or not seats:
        return parties.withColumn("blocks", F.lit(0).cast("long")).select("key", "blocks")
    return (parties
            .withColumn("seat", F.explode(_candidate_seats(
                F.col("target"), F.lit(float(total)), F.lit(seats), F.lit(count))))
            .select("key", _quotient(F.col("target")).alias("quotient"))
            .orderBy(F.desc("quotient"), "key").limit(seats)
            .groupBy("key").agg(F.count("*").alias("blocks")))


def apportion_shards(shards: DataFrame) -> DataFrame:
    """Divide each source's ``blocks`` among its shards by highest quotients.

    ``shards`` holds key, shard, shard_size, source_size, parties and blocks.
    """
    best = Window.partitionBy("key").orderBy(F.desc("quotient"), "shard")
    return (shards
            .withColumn("seat", F.explode(_candidate_seats(
                F.col("shard_size"), F.col("source_size"), F.col("blocks"), F.col("parties"))))
            .withColumn("quotient", _quotient(F.col("shard_size")))
            .withColumn("place", F.row_number().over(best))
            .where(F.col("place") <= F.col("blocks"))
            .groupBy("key", "shard").agg(F.count("*").alias("quota")))


def shard_words(quotas: DataFrame, block_words: int, max_repeats: int) -> DataFrame:
    """Turn each shard's ``quota`` of blocks into ``words`` that sum to its source's target.

    Blocks beyond the target are shortened.  Words that are missing, since a
    shard is full or the last block is a part of one, go to shards with room.
    """
    earlier = Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    source = Window.partitionBy("key")
    room = F.col("shard_size") * max_repeats

    def share(words: Column, most: Column) -> Column:
        """What a shard gets of ``words`` after the earlier shards took up to their ``most``."""
        return F.greatest(F.lit(0), F.least(
            most, words - F.coalesce(F.sum(most).over(earlier), F.lit(0))))

    return (quotas
            .withColumn("goal", F.round("target").cast("long"))
            .withColumn("dealt", F.least(F.coalesce("quota", F.lit(0)) * block_words, room))
            .withColumn("dealt", share(F.col("goal"), F.col("dealt")))
            .withColumn("room", room - F.col("dealt"))
            .withColumn("missing", F.col("goal") - F.sum("dealt").over(source))
            .withColumn("words", F.col("dealt") + share(F.col("missing"), F.col("room")))
            .drop("goal", "dealt", "room", "missing"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, blocks: int = BLOCKS,
                shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Return doc_id, size, source_size, target and ``taken`` for every document.

    ``taken`` is how many words of the document the mix uses, repeats counted;
    it never exceeds ``max_repeats`` times the document's size.  The order of
    documents within a shard depends on ``seed`` and doc_id alone, so reruns
    agree.  Null texts have size 0 and give nothing; documents without a
    source form a source of their own; an empty table gives an empty result.
    The mix has about ``blocks`` blocks of at least one word.  Documents are
    dealt over ``shards`` slots for each source, and a shard is a run of slots.
    """
    work_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source",
        F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("key"),
        word_count(F.col("text")).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)).alias("slot"),
        F.xxhash64(F.lit(seed + 1), "doc_id").alias("draw")).checkpoint()

    slots = sized.groupBy("key", "source", "slot").agg(F.sum("size").alias("slot_size")).checkpoint()
    sources = source_targets(
        slots.groupBy("key", "source").agg(F.sum("slot_size").alias("source_size")),
        weights, max_repeats).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    block_words = max(1, math.ceil(total / blocks))
    seats = (sources.join(apportion(sources, round(total / block_words)), "key", "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(0)))
             .withColumn("parties", F.greatest(F.lit(1), F.least(
                 F.lit(shards), F.floor(F.col("blocks") / SHARD_BLOCKS)))))

    in_shard = Window.partitionBy("key", "shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (slots.join(seats, "key")
             .withColumn("shard", F.floor(F.col("slot") * F.col("parties") / shards))
             .withColumn("slot_start", F.coalesce(F.sum("slot_size").over(in_shard), F.lit(0)))
             .select("key", "slot", "slot_size", "slot_start", "shard", "source_size", "target",
                     "blocks", "parties").checkpoint())
    cells = (slots.groupBy("key", "shard", "source_size", "target", "blocks", "parties")
             .agg(F.sum("slot_size").alias("shard_size")))
    plan = shard_words(cells.join(apportion_shards(cells), ["key", "shard"], "left"),
                       block_words, max_repeats)
    plan = (slots.select("key", "slot", "slot_start", "shard")
            .join(plan.select("key", "shard", "shard_size", "source_size", "target", "words"), ["key", "shard"]))

    earlier = (Window.partitionBy("key", "slot").orderBy("draw", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    passes = F.floor(F.col("words") / F.greatest("shard_size", F.lit(1)))
    rest = F.col("words") - passes * F.col("shard_size")
    partly = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("slot_start") - F.col("before")))
    return (placed.join(plan, ["key", "slot"])
            .select("doc_id", "size", "source_size", "target",
                    (passes * F.col("size") + partly).cast("long").alias("taken")))
