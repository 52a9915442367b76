"""The readable duration label printed for call timings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of a duration in nanoseconds, smallest first, each with the number of
# it that make one of the next unit.  Whole weeks are dropped.
UNITS = [("ns", 1000), ("μs", 1000), ("ms", 1000), ("s", 60), ("m", 60), ("h", 24), ("d", 7)]


def duration_label(nanos: Column) -> Column:
    """Label ``nanos`` by its two highest non-zero units, truncated: ``1s 234ms``, ``1m``, ``0ns``.

    Walking up the units, a unit whose count is below its base is recorded and
    ends the walk; otherwise its remainder is recorded when non-zero and the
    walk carries on.  Seven whole days leave nothing, so the label is "".
    """
    n = nanos.cast("long")
    parts = []
    scale = 1
    for unit, base in UNITS:
        count = F.floor(n.cast("decimal(20,0)") / F.lit(scale)).cast("long") if scale > 1 else n
        reached = n >= F.lit(scale) if scale > 1 else F.lit(True)
        below = count < F.lit(base)
        value = F.when(below, count).otherwise(count % F.lit(base))
        recorded = reached & (below | (value != F.lit(0)))
        parts.append(F.when(recorded, F.concat(value.cast("string"), F.lit(unit))))
        scale *= base
    highest_first = F.array_compact(F.array(*reversed(parts)))
    return F.when(n.isNotNull(), F.array_join(F.slice(highest_first, 1, 2), " "))
