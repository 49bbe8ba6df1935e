"""Order-independent sums of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Up to 10 digits before the point: 10 billion such values can be added without overflow.
EXACT = "decimal(28,18)"


def exact_sum(col: Column | str) -> Column:
    """Sum of a double column that does not depend on the order rows are added in.

    Floating-point addition is not associative, so a plain ``sum`` can change in its last bits
    with the partitioning. Each value below 10 billion is summed as a decimal, and the total is
    converted back to double. Larger values, NaN and infinity are added as doubles.
    """
    c = F.col(col) if isinstance(col, str) else col
    as_decimal = c.try_cast(EXACT)
    rest = F.sum(F.when(as_decimal.isNull(), c))
    exact = F.sum(as_decimal).cast("double")
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)
