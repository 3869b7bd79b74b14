"""Binary search in an array column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    when,
)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, in logarithmic time.

    Both arguments are evaluated at every step, so pass column references rather than expressions.
    """

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    top_bit = log2(size(sorted_array) + 0.5).cast("int")
    return aggregate(sequence(greatest(top_bit, lit(0)), lit(0)), lit(0), search_step)
