"""Feature engineering helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, floor, least, lit, weekday

from shiftledger.functions.clock import MINUTES_PER_DAY
from shiftledger.functions.values import clamp_non_negative


def feature_vector(columns: Sequence[Column]) -> Column:
    return array_to_vector(array(*(column.cast("double") for column in columns)))


def clamp_to_day(minutes: Column | str) -> Column:
    """Clamp minutes to between 0 and 24 hours so data entry errors cannot distort a model."""
    return least(clamp_non_negative(minutes), lit(MINUTES_PER_DAY))


def round_to_step(minutes: Column, step: int) -> Column:
    """Convert minutes to the nearest whole number of steps."""
    return floor(minutes / step + 0.5).cast("int")


def is_weekday(day: Column | str) -> Column:
    return weekday(day) < 5
