"""Bitwise-reproducible sums of doubles, independent of how the rows are partitioned.

Floating-point addition is exact, and therefore order-independent, as long as all terms and their total lie on the same
53-bit grid. Each value is therefore split into a high-order part on a coarse grid and a remainder on a fine grid
(Demmel and Nguyen, 2013). The residual below the fine grid is far smaller than the rounding error of an ordinary sum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint


def reproducible_sum(value: Column, max_abs: float, n_rows: int) -> Column:
    """Return a reproducible sum aggregate for at most ``n_rows`` values, each at most ``max_abs`` in magnitude."""
    coarse_step = 2 * math.ulp(max_abs * n_rows)
    fine_step = 2 * math.ulp(coarse_step * n_rows)
    coarse = rint(value / coarse_step) * coarse_step
    fine = rint((value - coarse) / fine_step) * fine_step
    return F.sum(coarse) + F.sum(fine)
