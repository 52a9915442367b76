"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How each aggregate joins what it found in two stretches of rows.
ADD, XOR, LATEST = (F.sum, lambda a, b: a + b), (F.bit_xor, lambda a, b: a.bitwiseXOR(b)), (F.max, F.greatest)


def running(rows: DataFrame, group: list[str], place: str, totals: dict[str, tuple[Column, tuple[Callable, Callable]]], bits: int = 16) -> DataFrame:
    """Add to each row (or put in place of its columns of the same names) the totals over the rows of its group up to and including itself, in the order of ``place``.

    ``totals`` gives a column and ``ADD``, ``XOR`` or ``LATEST`` (the greatest
    value so far) for each new name; nulls are passed over.  ``place`` is a
    long, and rows of a group at the same place see each other.  Each task sums
    up one block of 2^``bits`` places; what the blocks before come to is added
    afterwards, so a group may hold any part of the table.  Rows without a
    group are left out.
    """
    kept, block = rows.columns, [*group, "_block"]
    rows = rows.withColumns({"_block": F.shiftright(place, bits), **{f"_{name}": column for name, (column, _) in totals.items()}})
    blocks = rows.groupBy(*block).agg(*[how[0](f"_{name}").alias(f"_{name}") for name, (_, how) in totals.items()])
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    held = blocks.select(*block, *[how[0](f"_{name}").over(earlier).alias(f"_{name}_before") for name, (_, how) in totals.items()])
    within = Window.partitionBy(*block).orderBy(place).rangeBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({name: how[0](f"_{name}").over(within) for name, (_, how) in totals.items()}).join(held, block)
    both = {name: F.coalesce(how[1](F.col(f"_{name}_before"), F.col(name)), name, f"_{name}_before") for name, (_, how) in totals.items()}
    return summed.withColumns(both).select(*[c for c in kept if c not in totals], *totals)
