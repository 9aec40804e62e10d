"""Document fingerprints that tell which paragraphs differ between two versions.

A text is cut into paragraphs, and a long paragraph at the first end of a sentence
after ``PIECE`` characters. Each distinct piece has a 64-bit digest. The fingerprint is
an invertible Bloom lookup table: a digest is added to one cell in each of ``PARTS``
parts, and a cell keeps the number of its digests, their exclusive or, and that of their
check values.

Subtracting one version's table from the other's cancels the common pieces. A cell left
with a single digest gives it away, and taking it out of its other cells frees the next
one (peeling). A comparison that gets stuck is repeated with a table twice as large,
until every differing digest is recovered. ``stored_differences`` compares stored
fingerprints without the texts; it tells up to about a dozen differing pieces.

``differences`` keeps cells as rows that stay in the partition of their comparison, so
all rounds of peeling run without another shuffle, and work grows in proportion to the
number of pieces.

A null text counts as empty. Two empty texts have likeness 1; an empty and a non-empty
one 0. Equal texts have equal fingerprints. Repeated pieces count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.sources.tables import materialize

PIECE = 160
PARTS = 3
#: Bits of a digest that choose its cell in one part.
CELL_BITS = 21
#: Cells of a stored fingerprint, as bits for each part.
STORED_BITS = 3
#: Times that each part's single cells are taken out before a comparison counts as stuck.
PASSES = 3


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the pieces of a text."""
    pattern = rf"[^\n]{{1,{PIECE}}}+[^.!?\n]{{0,{PIECE}}}+[.!?]*+\n*+|\n++"
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))


def fingerprint(digests: Column) -> Column:
    """A small table as text: number and exclusive or of the digests of each cell, and of their check values, in hexadecimal."""
    last = 2**STORED_BITS - 1

    def cell(held: Column, part: Column, at: Column) -> Column:
        own = F.filter(held, lambda d: F.call_function("shiftrightunsigned", d, part * CELL_BITS).bitwiseAND(F.lit(last)) == at)
        joined = lambda value: F.hex(F.aggregate(own, F.lit(0).cast("long"), lambda all, d: all.bitwiseXOR(value(d))))
        return F.concat_ws(":", F.hex(F.size(own)), joined(lambda d: d), joined(F.xxhash64))

    def cells(held: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.lit(PARTS * (last + 1) - 1))
        return F.array_join(F.transform(numbers, lambda i: cell(held, F.shiftright(i, STORED_BITS), i.bitwiseAND(F.lit(last)))), ".")

    return F.element_at(F.transform(F.array(digests), cells), 1)


def _place(digest: Column, part: int, bits: Column) -> Column:
    """Number of a digest's cell in a part whose size is 2**bits."""
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    return F.shiftrightunsigned(digest, part * CELL_BITS).bitwiseAND(mask) + F.lit(part << CELL_BITS).cast("long")


def _cell(place: Column, n: Column, keys: Column, checks: Column) -> Column:
    return F.struct(place.alias("place"), n.cast("long").alias("n"), keys.alias("keys"), checks.alias("checks"))


def _summed(rows: DataFrame) -> DataFrame:
    """Cells with equal places added up; empty ones go."""
    cells = rows.select("pair", "bits", "cell.*").groupBy("pair", "bits", "place")
    summed = cells.agg(F.sum("n").alias("n"), F.bit_xor("keys").alias("keys"), F.bit_xor("checks").alias("checks"))
    return summed.filter("n != 0 or keys != 0 or checks != 0")


def _peeled(cells: DataFrame, part: int) -> DataFrame:
    """Take the digests that are alone in a cell of ``part`` out of all their cells.

    A digest that was found moves to a negative place of its own.
    """
    digest, check = F.col("keys"), F.xxhash64("keys")
    single = F.col("place").between(part << CELL_BITS, ((part + 1) << CELL_BITS) - 1) & (F.abs("n") == 1) & (check == F.col("checks"))
    found = _cell(digest.bitwiseOR(F.lit(-(2**63))), F.col("n"), digest, check)
    others = [_cell(_place(digest, other, F.col("bits")), -F.col("n"), digest, check) for other in range(PARTS) if other != part]
    same = _cell(F.col("place"), F.col("n"), digest, F.col("checks"))
    return _summed(cells.select("pair", "bits", F.explode(F.when(single, F.array(found, *others)).otherwise(F.array(same))).alias("cell")))


def _attempt(pairs: DataFrame, larger: int) -> DataFrame:
    """pair, removed, added, stuck: one comparison of every pair with tables 2**larger times the usual size."""
    expected = F.ceil(F.log2(F.size("left") + F.size("right") + 2)).cast("int") - 1 + larger
    bits = F.least(expected, F.lit(CELL_BITS))
    sides = F.concat(F.transform("left", lambda d: F.struct(d.alias("d"), F.lit(1).alias("n"))), F.transform("right", lambda d: F.struct(d.alias("d"), F.lit(-1).alias("n"))))
    digests = pairs.repartition("pair").select("pair", bits.alias("bits"), F.explode(sides).alias("one"))
    places = [_cell(_place(F.col("one.d"), part, F.col("bits")), F.col("one.n"), F.col("one.d"), F.xxhash64("one.d")) for part in range(PARTS)]
    return _told(_summed(digests.select("pair", "bits", F.explode(F.array(*places)).alias("cell"))))


def _told(cells: DataFrame) -> DataFrame:
    """pair, removed, added, stuck: what peeling recovers from subtracted tables."""
    for _ in range(PASSES):
        for part in range(PARTS):
            cells = _peeled(cells, part)
    found = F.col("place") < 0
    return cells.groupBy("pair").agg(
        F.collect_list(F.when(found & (F.col("n") > 0), F.col("keys"))).alias("removed"),
        F.collect_list(F.when(found & (F.col("n") < 0), F.col("keys"))).alias("added"),
        F.max(~found).alias("stuck"),
    )


def stored_differences(pairs: DataFrame) -> DataFrame:
    """Subtract and peel stored fingerprints: pair, removed, added, stuck.

    ``pairs`` has a unique long ``pair`` and the fingerprints ``left`` and ``right``. Equal ones have no row. Where ``stuck``
    is true, more differs than they can tell, and ``differences`` needs the digests.
    """
    numbers = lambda cell: F.transform(F.split(cell, ":"), lambda number: F.conv(number, 16, -10).cast("long"))
    table = lambda side: F.transform(F.split(side, r"\."), numbers).alias(side)

    def subtract(both: Column, i: Column) -> Column:
        place = F.shiftright(i, STORED_BITS).cast("long") * 2**CELL_BITS + i % 2**STORED_BITS
        left, right = both["left"], both["right"]
        return _cell(place, left[0] - right[0], left[1].bitwiseXOR(right[1]), left[2].bitwiseXOR(right[2]))

    tables = pairs.repartition("pair").select("pair", F.arrays_zip(table("left"), table("right")).alias("both"))
    cells = tables.select("pair", F.lit(STORED_BITS).alias("bits"), F.explode(F.transform("both", subtract)).alias("cell"))
    return _told(_summed(cells))


def differences(pairs: DataFrame) -> DataFrame:
    """Recover what differs between two versions: pair, removed, added.

    ``pairs`` has a unique long ``pair`` and the digests ``left`` and ``right``. The result
    has a row for each pair with a difference: digests only in ``left`` and only in ``right``.
    Pairs that even the largest table cannot tell apart are compared digest by digest.
    """
    done, larger = None, 0
    while True:
        tried = materialize(_attempt(pairs, larger), "fingerprints")
        done = tried.filter("not stuck") if done is None else done.union(tried.filter("not stuck"))
        stuck = tried.filter("stuck").select("pair")
        if larger == CELL_BITS or stuck.isEmpty():
            rest = pairs.join(stuck, "pair", "left_semi")
            exact = [F.array_except(a, b).alias(name) for a, b, name in (("left", "right", "removed"), ("right", "left", "added"))]
            return done.drop("stuck").union(rest.select("pair", *exact))
        pairs, larger = pairs.join(stuck, "pair", "left_semi"), larger + 1


def likeness(left: Column, removed: Column, added: Column) -> Column:
    """Common pieces over all pieces of two texts: 0 to 1. Without a difference, ``removed`` and ``added`` are null."""
    gone, new = F.coalesce(F.size(F.coalesce(removed, F.array())), F.lit(0)), F.size(F.coalesce(added, F.array()))
    every = F.size(left) + new
    return F.when(every == 0, 1.0).otherwise((F.size(left) - gone) / every)
