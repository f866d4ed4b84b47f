"""Statistics over a sample stored in an array column, such as one document's execution times.

Arrays must not contain nulls and must be sorted for percentiles. Empty arrays return null. For
statistics across rows, see `wattline.plans.quantiles`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.binding import bind

# The upper percentiles that every summary reports.
UPPER_PERCENTILES = {"p90": 0.9, "p95": 0.95, "p99": 0.99}
SUMMARY_FIELDS = ("mean", "std_dev", "min", "max", *UPPER_PERCENTILES)

# Box plot quartiles, and the maximum whisker length as a multiple of the interquartile range.
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def array_sum(values: Column) -> Column:
    """Return the sum in double precision, or 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean in double precision."""
    return F.try_divide(array_sum(values), F.size(values))


def array_std_dev(values: Column, mean: Column) -> Column:
    """Return the population standard deviation.

    ``mean`` is evaluated for every element, so pass a value bound with `bind`.
    """
    sum_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return F.sqrt(F.try_divide(sum_squares, F.size(values)))


def interpolate(low: Column, high: Column, position: Column) -> Column:
    """Interpolate linearly between the values at the ranks around a fractional ``position``.

    Interpolation starts from the nearer rank to match NumPy's floating-point rounding.
    """
    low = low.cast("double")
    high = high.cast("double")
    frac = position - F.floor(position)
    return F.when(frac < 0.5, low + (high - low) * frac).otherwise(
        high - (high - low) * (1 - frac)
    )


def array_percentile(values: Column, fraction: float) -> Column:
    """Return the percentile interpolated linearly at zero-based position ``fraction * (n - 1)``."""
    position = (F.size(values) - 1) * F.lit(fraction)
    low = F.get(values, F.floor(position).cast("int"))
    high = F.get(values, F.ceil(position).cast("int"))
    return interpolate(low, high, position)


def array_summary(values: Column) -> Column:
    """Return a struct of `SUMMARY_FIELDS`, using the population standard deviation."""

    def build_summary(mean: Column) -> Column:
        return F.struct(
            mean.alias("mean"),
            array_std_dev(values, mean).alias("std_dev"),
            F.array_min(values).alias("min"),
            F.array_max(values).alias("max"),
            *(
                array_percentile(values, p).alias(name)
                for name, p in UPPER_PERCENTILES.items()
            ),
        )

    return bind(array_mean(values), build_summary)


def box_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, beyond which values are outliers."""
    margin = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def array_box(values: Column) -> Column:
    """Return a struct of the quartiles, ``whisker_low``, ``whisker_high`` and ``outliers``."""

    def build_box_stats(box: Column) -> Column:
        low, high = box_fences(box["q1"], box["q3"])
        inliers = F.filter(values, lambda value: value.between(low, high))
        return F.struct(
            *(box[name].alias(name) for name in QUARTILES),
            F.least(F.array_min(inliers), box["q1"]).alias("whisker_low"),
            F.greatest(F.array_max(inliers), box["q3"]).alias("whisker_high"),
            F.filter(values, lambda value: ~value.between(low, high)).alias("outliers"),
        )

    quartiles = (
        array_percentile(values, p).alias(name) for name, p in QUARTILES.items()
    )
    return bind(F.struct(*quartiles), build_box_stats)
