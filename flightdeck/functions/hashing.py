"""Reproducible per-row random numbers.

Sampling and splitting must not depend on partitioning or row order, so each
row's draw is a hash of a seed and the row's own values.  Exact copies of a row
draw the same number, so they are kept, dropped or placed together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def uniform_draw(seed: int, *cols: str | Column) -> Column:
    """A number in [0, 1) determined by the seed and the given columns.

    The top 53 bits of a 64-bit xxHash become the mantissa of a double.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
