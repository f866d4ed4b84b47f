"""UTC calendar arithmetic on epoch seconds.

Timestamps are kept as integers, so results do not depend on the session time zone and extreme
values from a faulty plug clock cannot overflow a timestamp type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.numbers import as_column, floor_to, floor_div

MINUTE = 60
HOUR = 3_600
DAY = 86_400
HOURS_PER_DAY = 24


def hour_start(seconds: Column | str) -> Column:
    """Truncate epoch seconds to the start of the hour."""
    return floor_to(seconds, HOUR)


def day_start(seconds: Column | str) -> Column:
    """Truncate epoch seconds to the start of the UTC day."""
    return floor_to(seconds, DAY)


def hour_of_day(seconds: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor_div(F.pmod(as_column(seconds), F.lit(DAY)), HOUR).cast("int")


def is_weekend(seconds: Column | str) -> Column:
    """Return whether the UTC day is a Saturday or Sunday. Epoch day 0 was a Thursday."""
    days_since_monday = F.pmod(floor_div(seconds, DAY) + 3, F.lit(7))
    return days_since_monday >= 5
