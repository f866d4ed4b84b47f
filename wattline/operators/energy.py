"""The two core analyses (average load per plug, total work per house) and related aggregations.

Readings are used as stored: duplicates are not removed, and a null key forms its own group. All
analyses use partial aggregation before the shuffle, so a hot plug contributes only one row per
input partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.schema import HOUSEHOLD_KEY, LOAD, PLUG_KEY, WORK


def filter_by_property(readings: DataFrame, *codes: int) -> DataFrame:
    """Filter readings to the given property codes. A null or unknown property never matches."""
    return readings.filter(F.col("property").isin(*codes))


def when_property(code: int, column: Column) -> Column:
    """Return ``column`` where the property is ``code``, else null, for conditional aggregates."""
    return F.when(F.col("property") == code, column)


def repartition_readings(
    readings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition evenly into ``num_partitions``. This shuffles raw rows, so it is opt-in.

    Range partitioning by plug and timestamp splits a hot plug and keeps each other plug's rows
    together, so an analysis does not shuffle a partial result for every plug from every partition.
    """
    if num_partitions is None:
        return readings
    return readings.repartitionByRange(num_partitions, *PLUG_KEY, "timestamp")


def average_load_per_plug(readings: DataFrame) -> DataFrame:
    """Compute each plug's mean load, without time weighting."""
    loads = filter_by_property(readings, LOAD)
    return loads.groupBy(*PLUG_KEY).agg(F.avg("value").alias("average_load"))


def latest_work_per_plug(readings: DataFrame) -> DataFrame:
    """Return each plug's maximum counter value and, independently, its latest work timestamp.

    After a counter reset the two come from different readings.
    """
    return (
        filter_by_property(readings, WORK)
        .groupBy(*PLUG_KEY)
        .agg(
            F.max("value").alias("latest_work"),
            F.max("timestamp").alias("latest_timestamp"),
        )
    )


def sum_work_per_house(plug_work: DataFrame) -> DataFrame:
    """Sum the ``latest_work`` of each house's plugs."""
    return plug_work.groupBy("house_id").agg(F.sum("latest_work").alias("total_work"))


def total_work_per_house(readings: DataFrame) -> DataFrame:
    """Sum the maximum counter values of each house's plugs.

    Does not correct for starting values or resets; see `wattline.operators.consumption` for that.
    """
    return sum_work_per_house(latest_work_per_plug(readings))


def result_counts(readings: DataFrame) -> DataFrame:
    """Return a single row with the counts of readings, plugs with load and houses with work."""
    plug_stats = readings.groupBy(*PLUG_KEY).agg(
        F.count("*").alias("readings"),
        F.bool_or(F.col("property") == LOAD).alias("has_load"),
        F.bool_or(F.col("property") == WORK).alias("has_work"),
    )
    house_stats = plug_stats.groupBy("house_id").agg(
        F.sum("readings").alias("readings"),
        F.count_if("has_load").alias("load_plugs"),
        F.bool_or("has_work").alias("has_work"),
    )
    return house_stats.agg(
        F.zeroifnull(F.sum("readings")).alias("row_count"),
        F.zeroifnull(F.sum("load_plugs")).alias("load_count"),
        F.count_if("has_work").alias("work_count"),
    )


def plug_totals(readings: DataFrame) -> DataFrame:
    """Compute mergeable per-plug aggregates for both core analyses. See `merge_plug_totals`."""
    load = when_property(LOAD, F.col("value"))
    return (
        filter_by_property(readings, LOAD, WORK)
        .groupBy(*PLUG_KEY)
        .agg(
            F.count(load).alias("load_readings"),
            F.sum(load).alias("load_sum"),
            F.max(when_property(WORK, F.col("value"))).alias("latest_work"),
            F.max(when_property(WORK, F.col("timestamp"))).alias("latest_timestamp"),
        )
    )


def merge_plug_totals(totals: DataFrame) -> DataFrame:
    """Merge `plug_totals` from separate batches into one row per plug and add ``average_load``."""
    return (
        totals.groupBy(*PLUG_KEY)
        .agg(
            F.sum("load_readings").alias("load_readings"),
            F.sum("load_sum").alias("load_sum"),
            F.max("latest_work").alias("latest_work"),
            F.max("latest_timestamp").alias("latest_timestamp"),
        )
        .withColumn("average_load", F.try_divide("load_sum", "load_readings"))
    )


def energy_rollup(readings: DataFrame) -> DataFrame:
    """Roll up both core analyses to plug, household, house and fleet level in a single scan.

    Keys below a row's ``level`` are null. The fleet row is returned even for empty input.
    """
    totals = plug_totals(readings)
    agg_exprs = (
        F.count("*").alias("plugs"),
        F.try_divide(F.sum("load_sum"), F.sum("load_readings")).alias("average_load"),
        F.sum("latest_work").alias("total_work"),
    )
    level = (
        F.when(F.grouping("plug_id") == 0, "plug")
        .when(F.grouping("household_id") == 0, "household")
        .otherwise("house")
    )
    grouped = totals.groupingSets([PLUG_KEY, HOUSEHOLD_KEY, ["house_id"]], *PLUG_KEY)
    fleet_totals = totals.agg(F.lit("fleet").alias("level"), *agg_exprs)
    return (
        grouped.agg(level.alias("level"), *agg_exprs)
        .unionByName(fleet_totals, allowMissingColumns=True)
        .select("level", *PLUG_KEY, "plugs", "average_load", "total_work")
    )
