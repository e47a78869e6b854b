"""Mixing sources to target weights, in blocks of a fixed number of words.

The words of each source are packed into blocks.  Every output shard draws how
many blocks it takes from each source (a multinomial draw).  A source's slots
run through a pseudorandom permutation of its blocks, again and again, so a
block comes up a second time only after all others came up once.  Slots and
blocks meet in a join on the block's number.

Only DataFrame functions are used, and every draw is a hash, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphvec.functions.random import uniform
from graphvec.session import Scratch
from graphvec.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_GAP = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
SHARD_SLOTS = 65_536
#: Most slots that one task writes out, about.
SLOTS_A_TASK = 1 << 20
#: Cells of the lookup from a random number to a source.
CELLS = 1024
PERMUTATION_ROUNDS = 10


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """``(source, sid, source_size, target)`` for the ``(source, source_size)`` rows of ``sizes``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times the sum of all sizes.  No target exceeds ``cap`` times its
    source's size; what is cut off goes to the others by weight.  The table has
    one row for each source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("sid", F.row_number().over(in_order) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("sid") % len(weights) + 1).cast("int"))
    full = ranked.withColumn("weight", weight).withColumn("most", cap * F.col("source_size"))
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), "sid")
    before, rest = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = full.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight") * (1 + 1e-12), F.col("level"))
    # Taking more sources as full than need be only lowers the level, so the highest that fits is right.
    shared = levels.withColumn("level", F.coalesce(F.max(fits).over(every), F.lit(float("inf"))))
    return shared.select("source", "sid", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def permuted(number: str, size: str, *keys: str, seed: int = 0) -> Column:
    """The image of ``number`` under a pseudorandom permutation of ``0 .. size - 1``.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (CRYPTO 2012).
    Each round pairs numbers up and swaps a pair or not, by a hash of the pair.
    """

    def swap_or_not(x: Column, r: Column) -> Column:
        partner = F.pmod(F.xxhash64(F.lit(seed), r, *keys) % F.col(size) - x, F.col(size))
        return F.when(F.xxhash64(F.lit(seed), -r, F.greatest(x, partner), *keys) % 2 == 0, partner).otherwise(x)

    rounds = F.array(*[F.lit(r) for r in range(1, PERMUTATION_ROUNDS + 1)])
    return F.aggregate(rounds, F.col(number).cast("long"), swap_or_not)


class Mix:
    """A drawn mix: its sources, the place of each row in its source, and the slots.

    * ``sources``: ``(source, sid, source_size, target, blocks, slots)``
    * ``rows``: ``(doc_id, text_key, copy, sid, size, start)``; ``start`` counts
      the source's words before the row
    * ``slots``: ``(shard, sid, block, use)``; ``use`` counts earlier rounds
    """

    def __init__(self, sources: DataFrame, rows: DataFrame, slots: DataFrame, block_words: int):
        self.sources, self.rows, self.slots, self.block_words = sources, rows, slots, block_words

    def pieces(self) -> DataFrame:
        """``rows`` with one row for each block they reach into, and the piece's first and end word."""
        b, end = self.block_words, F.col("start") + F.col("size")
        reach = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / b), F.floor((end - 1) / b)))
        return self.rows.withColumn("block", F.explode_outer(reach)).withColumns(
            {"low": F.greatest(F.col("block") * b, "start") - F.col("start"), "high": F.least((F.col("block") + 1) * b, end) - F.col("start")}
        )


def _place_rows(docs: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Sizes of all rows with their source's number, and the sources with targets.

    Running sums go over chunks of about the square root of all rows, then over
    the chunks' totals, so that a large source is not summed by one task.
    """
    sized = scratch.write(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("source").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    sources = scratch.write(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "sources")
    chunks = int(sized.count() ** 0.5) + 1
    numbered = sized.join(sources.select(F.col("source").alias("name"), "sid"), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "text_key", "sid", "size", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(chunks)).alias("chunk")
    )
    inside = Window.partitionBy("sid", "chunk").orderBy("doc_id", "text_key")
    same = Window.partitionBy("sid", "chunk", "doc_id", "text_key").orderBy("size")
    ahead = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = numbered.groupBy("sid", "chunk").agg(F.sum("size").alias("total"))
    before = Window.partitionBy("sid").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("sid", "chunk", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("chunk_start"))
    placed = (
        numbered.withColumn("ahead", ahead)
        .withColumn("copy", F.row_number().over(same))
        .join(starts, ["sid", "chunk"])
        .select("doc_id", "text_key", "copy", "sid", "size", (F.col("chunk_start") + F.col("ahead")).alias("start"))
    )
    return scratch.write(placed, "places"), sources


def _draw_slots(sources: DataFrame, scratch: Scratch, seed: int) -> DataFrame:
    """``(shard, sid, j)``: the sources drawn for each output shard; ``j`` numbers a source's slots.

    Draws beyond a source's own number of slots go to sources that were drawn
    too rarely, so that the whole mix meets its targets.
    """
    spark = sources.sparkSession
    before = Window.orderBy("sid").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sources.where("slots > 0").select("sid", "slots", F.coalesce(F.sum("slots").over(before), F.lit(0)).alias("low"))
    total = sources.agg(F.sum("slots")).first()[0] or 0
    if not total:
        return spark.createDataFrame([], "shard long, sid int, j long")

    def cell(ticket):
        return F.floor(ticket * CELLS / total)

    guide = scratch.write(
        ranges.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("low") + F.col("slots") - 1)))), "guide"
    )
    draws = spark.range(total).select(F.floor(F.col("id") / SHARD_SLOTS).alias("shard"), F.floor(uniform(seed, "slot", "id") * total).alias("ticket"))
    drawn = scratch.write(
        draws.withColumn("cell", cell(F.col("ticket")))
        .join(guide, "cell")
        .where((F.col("ticket") >= F.col("low")) & (F.col("ticket") < F.col("low") + F.col("slots")))
        .groupBy("shard", "sid", "slots")
        .agg(F.count(F.lit(1)).alias("n")),
        "draws",
    )
    earlier = Window.partitionBy("sid").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = drawn.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    got = sources.join(drawn.groupBy("sid").agg(F.sum("n").alias("got")), "sid", "left").select("sid", "slots", F.coalesce("got", F.lit(0)).alias("got"))
    over, under = F.greatest(F.col("got") - F.col("slots"), F.lit(0)), F.greatest(F.col("slots") - F.col("got"), F.lit(0))
    balance = got.select(
        "sid", "got", under.alias("under"),
        F.coalesce(F.sum(over).over(before), F.lit(0)).alias("over_start"), F.coalesce(F.sum(under).over(before), F.lit(0)).alias("under_start"),
    )
    spare = balance.where("under > 0").select(
        F.col("sid").alias("new_sid"), (F.col("got") - F.col("under_start")).alias("shift"),
        F.explode(F.sequence("under_start", F.col("under_start") + F.col("under") - 1)).alias("extra"),
    )
    # The few rows here become all slots, so their number decides over the tasks, not their size.
    tasks = max(spark.sparkContext.defaultParallelism, total // SLOTS_A_TASK + 1)
    every = (
        numbered.join(balance.select("sid", "over_start"), "sid")
        .repartition(tasks, "shard", "sid")
        .withColumn("j", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))
    )
    kept = every.where("j < slots").select("shard", "sid", "j")
    moved = (
        every.where("j >= slots")
        .withColumn("extra", F.col("over_start") + F.col("j") - F.col("slots"))
        .join(spare, "extra")
        .select("shard", F.col("new_sid").alias("sid"), (F.col("shift") + F.col("extra")).alias("j"))
    )
    return kept.unionByName(moved)


def draw_mix(docs: DataFrame, block_words: int = 64, seed: int = 11) -> Mix:
    """Draw a mix of ``docs``, which needs ``doc_id``, ``text`` and ``source``.

    A word is a run of anything but ASCII white space; a null text has none.  A
    null source is a source.  No document is taken more than twice, as no target
    exceeds twice its source.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    rows, targets = _place_rows(docs, scratch)
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.least(F.round(F.col("target") * F.col("blocks") / F.greatest("source_size", F.lit(1))).cast("long"), 2 * F.col("blocks"))
    sources = scratch.write(targets.withColumn("blocks", blocks).withColumn("slots", slots), "targets")
    drawn = _draw_slots(sources, scratch, seed).join(F.broadcast(sources.select("sid", "blocks")), "sid")
    turns = drawn.select("shard", "sid", "blocks", F.pmod("j", "blocks").alias("block"), F.floor(F.col("j") / F.col("blocks")).alias("use"))
    slots = turns.select("shard", "sid", permuted("block", "blocks", "sid", seed=seed).alias("block"), "use")
    return Mix(sources, rows, slots, block_words)


def words_taken(docs: DataFrame, block_words: int = 64, seed: int = 11) -> DataFrame:
    """``(doc_id, size, source, source_size, target, taken)`` for each row of ``docs``."""
    mix = draw_mix(docs, block_words, seed)
    uses = mix.slots.groupBy("sid", "block").agg(F.count(F.lit(1)).alias("uses"))
    taken = F.sum((F.col("high") - F.col("low")) * F.coalesce("uses", F.lit(0)))
    rows = mix.pieces().join(uses, ["sid", "block"], "left").groupBy("doc_id", "text_key", "copy", "sid", "size", "start").agg(taken.alias("taken"))
    return rows.join(F.broadcast(mix.sources), "sid").select(
        "doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mix_documents(docs: DataFrame, block_words: int = 64, seed: int = 11) -> DataFrame:
    """The drawn mix as documents, with the columns of ``docs``.

    Each document gives one row for each time the mix takes from it, with the
    words taken then, in their order and with the gaps after them.  ``n_chars``
    is counted again where ``docs`` has it.
    """
    mix = draw_mix(docs, block_words, seed)
    spans = (
        mix.pieces().where("block is not null").join(mix.slots.select("sid", "block", "use"), ["sid", "block"])
        .groupBy("doc_id", "text_key", "copy", "sid", "size", "use")
        .agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("spans"), F.sum(F.col("high") - F.col("low")).alias("n"))
    )
    spans = spans.join(F.broadcast(mix.sources.select("sid", "source")), "sid")
    spans = spans.select(*[F.col(c).alias(f"__{c}") for c in ("doc_id", "text_key", "copy", "source", "size", "use", "spans", "n")])
    keyed = docs.withColumn("__id", F.col("doc_id").cast("long")).withColumn("__key", F.xxhash64("text"))
    keyed = keyed.withColumn("__nth", F.row_number().over(Window.partitionBy("__id", "__key", "source").orderBy("__id")))
    same = F.col("__id").eqNullSafe(F.col("__doc_id")) & (F.col("__key") == F.col("__text_key")) & (F.col("__nth") == F.col("__copy"))
    same = same & F.col("source").eqNullSafe(F.col("__source"))
    words = F.regexp_extract_all("text", F.lit(WORD_AND_GAP), F.lit(0))
    part = F.array_join(F.flatten(F.transform("__spans", lambda s: F.slice("__words", (s["low"] + 1).cast("int"), (s["high"] - s["low"]).cast("int")))), "")
    taken = keyed.join(spans, same).withColumn("__words", F.when(F.col("__n") < F.col("__size"), words))
    taken = taken.withColumn("text", F.when(F.col("__n") < F.col("__size"), part).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return taken.select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of ``documents`` takes from each of them."""
    return words_taken(read_table(spark, folder, "documents"))
