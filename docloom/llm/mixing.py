"""Mix the sources of a corpus to target weights.

``targets`` shares a word budget between sources by weight, with a ceiling on how
often a source may repeat. ``quotas`` turns the targets into whole blocks of equal
size by the Sainte-Laguë method: the next block always goes to the source with the
highest quotient target / (2 * blocks + 1), and every training shard has a quota of its own.
``mix`` puts each source's documents in a seeded order and cuts that tape into blocks. From a
seeded start, each shard takes the next blocks that its quota allows, so that all shards have
the target weights. At the end of the tape it goes on at the beginning.

Only one row per source meets in a single task. Documents are numbered within
(source, hash slice), so a source that holds a third of the corpus is spread over
``SLICES`` groups.

Null texts have size 0 and take part with nothing taken; a null source is a source
of its own, ordered last. An empty table gives an empty result. Rows with equal
``doc_id`` are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents are numbered in this many independent groups.
SLICES = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """Target words per source from (source, source_size).

    The budget is ``share`` times all sizes. Sources in code-point order, null last,
    take the weights in turn. A source is full at ``max_repeats`` times its size; what
    it cannot take goes to the others by weight. With sources sorted by the level
    (words per unit of weight) at which they are full, the common level of the rest
    follows from running sums, without iterating.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    full = F.lit(float(max_repeats)) * F.col("source_size")
    by_level = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.lit(float(share)) * F.sum("source_size").over(everything)
    return (
        sizes.select("source", "source_size", weight.alias("_weight"), full.alias("_full"))
        .withColumn("_level", (budget - F.coalesce(F.sum("_full").over(before), F.lit(0.0))) / F.sum("_weight").over(onwards))
        .withColumn("_level", F.max(F.when(F.col("_full") / F.col("_weight") > F.col("_level"), F.col("_level"))).over(everything))
        .select("source", "source_size", F.least("_full", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_full"))).alias("target"))
    )


def quotas(target_table: DataFrame, block_words: int, shards: int = 1) -> DataFrame:
    """Blocks per source and shard (``source``, ``shard``, ``blocks``) by highest quotients.

    Sainte-Laguë gives seat ``s`` of a source the quotient target / (2s - 1). Rounding
    target / d with a divisor ``d`` a little too large hands out all but at most one
    block per source; only the seats between that and the rounding by a divisor a
    little too small compete for the rest. The method never takes a seat back when
    the house grows, so the blocks of a shard are the growth from one house to the next.
    """
    everything = Window.partitionBy()
    shard = F.explode(F.sequence(F.lit(1), F.lit(shards)))
    n, total = F.count(F.lit(1)).over(everything), F.sum("target").over(everything)
    house = F.round(F.col("_total") / block_words * F.col("_house") / shards)

    def seats(room: Column) -> Column:
        return F.floor(F.when(room > 0, F.col("target") / F.col("_total") * room).otherwise(0.0) + 0.5).cast("long")

    shares = (
        target_table.select("source", "target", n.alias("_n"), total.alias("_total"))
        .withColumn("_house", shard)
        .withColumn("_seats", house)
        .withColumn("_low", F.when((F.col("_total") > 0) & (F.col("_seats") > F.col("_n") / 2), seats(F.col("_seats") - F.col("_n") / 2)).otherwise(0))
        .withColumn("_high", F.when(F.col("_total") > 0, seats(F.col("_seats") + F.col("_n") / 2) + 1).otherwise(0))
    )
    open_seats = shares.filter("_high > _low").withColumn("_seat", F.explode(F.expr("sequence(_low + 1, _high)")))
    by_quotient = Window.partitionBy("_house").orderBy((F.col("target") / (2 * F.col("_seat") - 1)).desc(), F.col("source").asc_nulls_last(), "_seat")
    left = F.col("_seats") - F.col("_given")
    given = shares.groupBy("_house").agg(F.sum("_low").alias("_given"))
    won = (
        open_seats.join(given, "_house")
        .withColumn("_won", (F.row_number().over(by_quotient) <= left).cast("long"))
        .groupBy("source", "_house", "_low")
        .agg((F.col("_low") + F.sum("_won")).alias("_blocks"))
        .select("source", "_house", "_blocks")
    )
    grown = F.col("_blocks") - F.lag("_blocks", 1, 0).over(Window.partitionBy("source").orderBy("_house"))
    return won.select("source", F.col("_house").alias("shard"), grown.alias("blocks"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 64,
    seed: int = 17,
    shards: int = 16,
) -> DataFrame:
    """Words that the mix takes of each document: doc_id, source, size, source_size, target, taken, shards.

    ``taken`` counts repeats and never exceeds ``max_repeats`` times the size. ``shards`` has the training shard (from 1)
    of each time that the block with the document's first word is taken. The same
    input and seed give the same result, whatever the partitioning.
    """
    order = F.xxhash64("doc_id", "source", F.lit(seed))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("_order"))
    sized = sized.withColumn("_slice", F.pmod(F.col("_order"), F.lit(SLICES)))
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    wanted = targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, max_repeats)
    so_far = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    blocks = quotas(wanted, block_words, shards).withColumn("_until", so_far).groupBy(F.col("source").alias("_source"))
    blocks = blocks.agg(F.max("_until").alias("_quota"), F.array_sort(F.collect_list("_until")).alias("_until"))
    wanted = wanted.join(blocks, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    n = F.ceil(F.col("source_size") / block_words)
    passes = F.when(n > 0, F.floor(F.coalesce("_quota", F.lit(0)) / n)).otherwise(0)
    plan = wanted.select(
        F.col("source").alias("_source"), "source_size", "target", n.alias("_n"),
        F.least(passes, F.lit(max_repeats)).alias("_passes"),
        F.when(passes < max_repeats, F.coalesce("_quota", F.lit(0)) - passes * n).otherwise(0).alias("_run"),
        F.when(n > 0, F.pmod(F.xxhash64("source", F.lit(seed)), n)).otherwise(0).alias("_start"),
        "_until",
    )
    starts = F.sum("_words").over(Window.partitionBy("source").orderBy("_slice")) - F.col("_words")
    slices = slices.withColumn("_offset", starts).join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("_source"), F.col("_slice").alias("_slice_no"), "_offset", "source_size", "target", "_n", "_passes", "_run", "_start", "_until"
    )
    in_slice = Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.withColumn("_end", F.sum("size").over(in_slice))
        .join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_slice_no")))
        .withColumn("_end", F.col("_end") + F.col("_offset"))
    )
    taken = _taken_before(F.col("_end"), block_words) - _taken_before(F.col("_end") - F.col("size"), block_words)
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), _shards(block_words).alias("shards"))


def _shards(block_words: int) -> Column:
    """Shard of each time that the block with a document's first word is taken.

    ``turn`` numbers the source's blocks in the order in which they are taken, and ``_until`` has the number of them that are
    gone after each shard.
    """
    block = F.floor((F.col("_end") - F.col("size")) / block_words)
    first = F.pmod(block - F.col("_start"), F.greatest("_n", F.lit(1)))
    times = F.when(F.col("size") > 0, F.col("_passes") + (first < F.col("_run")).cast("int")).otherwise(0)
    turns = F.transform(F.array_repeat(first, times.cast("int")), lambda turn, again: turn + again * F.col("_n"))
    return F.transform(turns, lambda turn: F.size(F.filter("_until", lambda until: until <= turn)) + 1)


def _taken_before(word: Column, block_words: int) -> Column:
    """Words taken of the first ``word`` words of a source's tape.

    Every block is taken ``_passes`` times, and once more each of the ``_run`` blocks
    from ``_start`` on; the run goes on at the tape's beginning.
    """
    first, last = F.col("_start") * block_words, (F.col("_start") + F.col("_run")) * block_words
    run = F.least(F.greatest(word, first), last) - first
    wrapped = F.least(word, F.greatest(last - F.col("_n") * block_words, F.lit(0)))
    return F.col("_passes") * word + run + wrapped


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document comes as often as the words taken of it fill it, to the nearest whole
    number; one that is taken for less than half is left out. Documents without words
    stay as they are.
    """
    taken = mix(docs, **options).groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1)).cast("int").alias("_times"))
    rows = docs.select(F.struct("*").alias("_row"))
    joined = rows.join(taken.filter("_times > 0"), F.col("_row.doc_id").eqNullSafe(F.col("_id")))
    return joined.select(F.explode(F.array_repeat("_row", F.col("_times"))).alias("_row")).select("_row.*")
