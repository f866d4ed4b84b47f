"""Queries for load curves, peaks, load levels, and plug and house similarity."""

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import load_curves, load_levels, similarity
from wattline.queries.shared_sql import HOURLY_LOAD_CTE, PLUG_KEY_SQL, SERIES_CTE
from wattline.sources.tables import stored_readings


def hourly_house_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly load curve for each house."""
    return load_curves.hourly_house_load(stored_readings(spark, folder))


HOURLY_HOUSE_LOAD_SQL = f"""
    WITH {HOURLY_LOAD_CTE} SELECT house_id, hour_start, house_load, plugs FROM house_hours"""


def daily_peak_per_house(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak hour and load factor per house and day."""
    return load_curves.daily_peak_per_house(stored_readings(spark, folder))


DAILY_PEAK_PER_HOUSE_SQL = f"""
    WITH {HOURLY_LOAD_CTE}
    SELECT house_id, day_start,
           min(hour_start) FILTER (peak - house_load <= 1e-6) AS peak_hour_start,
           peak AS peak_load, avg(house_load) AS mean_load,
           CASE WHEN peak > 0 THEN mean_load / peak END AS load_factor
    FROM (SELECT *, max(house_load) OVER (PARTITION BY house_id, day_start) AS peak
          FROM house_hours)
    GROUP BY house_id, day_start, peak"""


def fleet_peak_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fleet's daily peak hour and each house's share of the peak load."""
    return load_curves.fleet_peak_contribution(stored_readings(spark, folder))


FLEET_PEAK_CONTRIBUTION_SQL = f"""
    WITH {HOURLY_LOAD_CTE}, near_peak AS (
        SELECT * FROM (SELECT *, sum(house_load) OVER (PARTITION BY hour_start) AS fleet_load
                       FROM house_hours)
        QUALIFY max(fleet_load) OVER (PARTITION BY day_start) - fleet_load <= 1e-6)
    SELECT day_start, house_id, hour_start AS peak_hour_start, house_load, fleet_load,
           CASE WHEN fleet_load > 0 THEN house_load / fleet_load END AS share
    FROM near_peak QUALIFY hour_start = min(hour_start) OVER (PARTITION BY day_start)"""


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each house's mean load by hour of day, split by weekday and weekend."""
    return load_curves.hour_of_day_profile(stored_readings(spark, folder))


HOUR_OF_DAY_PROFILE_SQL = f"""
    WITH {HOURLY_LOAD_CTE}
    SELECT house_id, isodow(make_timestamp(hour_start * 1000000)) >= 6 AS is_weekend,
           (hour_start // 3600 % 24)::INTEGER AS hour_of_day, count(*) AS days,
           avg(house_load) AS mean_load
    FROM house_hours GROUP BY ALL"""


def high_load_plug_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of plugs per house and hour whose median load exceeds the fleet median."""
    return load_curves.high_load_plug_share(stored_readings(spark, folder))


HIGH_LOAD_PLUG_SHARE_SQL = f"""
    WITH {SERIES_CTE}, timed AS (SELECT *, timestamp // 3600 * 3600 AS hour_start FROM loads),
    fleet AS (SELECT hour_start, median(value::DOUBLE) AS fleet_median FROM timed GROUP BY ALL),
    own AS (SELECT {PLUG_KEY_SQL}, hour_start, median(value::DOUBLE) AS plug_median FROM timed GROUP BY ALL)
    SELECT house_id, hour_start, fleet_median, count(*) AS plugs,
           count(*) FILTER (plug_median > fleet_median) AS high_plugs, high_plugs / plugs AS share
    FROM own JOIN fleet USING (hour_start) GROUP BY house_id, hour_start, fleet_median"""


def median_load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast house load two hours ahead from current load and the target hour's past median."""
    return load_curves.median_load_forecast(stored_readings(spark, folder))


MEDIAN_LOAD_FORECAST_SQL = f"""
    WITH {HOURLY_LOAD_CTE}, targets AS (
        SELECT house_id, hour_start + 7200 AS target_hour_start, house_load AS current_load,
               unnest(range(8)) AS days_back
        FROM house_hours)
    SELECT t.house_id, target_hour_start,
           (count(house_load) FILTER (days_back > 0))::INTEGER AS history_days,
           coalesce((current_load + median(house_load) FILTER (days_back > 0)) / 2,
                    current_load) AS forecast_load,
           max(house_load) FILTER (days_back = 0) AS actual_load
    FROM targets t LEFT JOIN house_hours h
      ON h.house_id = t.house_id AND hour_start = target_hour_start - days_back * 86400
    GROUP BY t.house_id, target_hour_start, current_load"""


def correlated_plug_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find plug pairs within a household whose hourly loads are positively correlated."""
    return similarity.correlated_plug_pairs(stored_readings(spark, folder))


_LINKS_CTE = """
    links AS (
        SELECT house_id, household_id, a.plug_id AS plug_a, b.plug_id AS plug_b,
               count(*) AS common_hours, corr(a.plug_load, b.plug_load) AS correlation
        FROM plug_hours a JOIN plug_hours b USING (house_id, household_id, hour_start)
        WHERE a.plug_id < b.plug_id GROUP BY ALL
        HAVING common_hours >= 24 AND correlation >= 0.7
           AND min(a.plug_load) < max(a.plug_load) AND min(b.plug_load) < max(b.plug_load))"""

CORRELATED_PLUG_PAIRS_SQL = f"WITH {HOURLY_LOAD_CTE}, {_LINKS_CTE} SELECT * FROM links"


def co_switching_plug_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group plugs into connected components of the load correlation graph."""
    return similarity.co_switching_plug_groups(stored_readings(spark, folder))


CO_SWITCHING_PLUG_GROUPS_SQL = f"""
    WITH RECURSIVE {HOURLY_LOAD_CTE}, {_LINKS_CTE}, reach AS (
        SELECT DISTINCT {PLUG_KEY_SQL}, plug_id AS other FROM plug_hours
        UNION
        SELECT {PLUG_KEY_SQL}, CASE other WHEN plug_a THEN plug_b ELSE plug_a END
        FROM reach JOIN links USING (house_id, household_id) WHERE other IN (plug_a, plug_b))
    SELECT {PLUG_KEY_SQL}, min(other) AS group_plug_id, count(*) AS group_size FROM reach GROUP BY ALL"""


def similar_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Find each house's three nearest neighbours by daily load profile."""
    return similarity.similar_houses(stored_readings(spark, folder))


def clipped_average_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plug's average load after removing outliers by iterative sigma clipping."""
    return load_levels.clipped_average_load(stored_readings(spark, folder))


CLIPPED_AVERAGE_LOAD_SQL = f"""
    WITH RECURSIVE {SERIES_CTE}, clipping AS (
        SELECT {PLUG_KEY_SQL}, 0 AS clips, list(value::DOUBLE) AS kept FROM loads GROUP BY ALL
        UNION ALL
        SELECT {PLUG_KEY_SQL}, clips + 1, [x FOR x IN kept IF abs(x - mean) <= 4 * std + 1e-6] AS fewer
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS std FROM clipping)
        WHERE clips < 10 AND len(fewer) < len(kept))
    SELECT {PLUG_KEY_SQL}, max(clips) AS rounds, max(len(kept)) - min(len(kept)) AS removed,
           min(len(kept)) AS remaining, arg_max(list_avg(kept), clips) AS clipped_load
    FROM clipping GROUP BY ALL"""


def plug_power_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each plug's idle and active load levels and the threshold between them."""
    return load_levels.plug_power_levels(stored_readings(spark, folder))


PLUG_POWER_LEVELS_SQL = f"""
    WITH RECURSIVE {SERIES_CTE}, splitting AS (
        SELECT {PLUG_KEY_SQL}, 0 AS splits, NULL::DOUBLE AS low_level, NULL::DOUBLE AS high_level,
               avg(value::DOUBLE) AS threshold, NULL::DOUBLE AS high_share
        FROM loads GROUP BY ALL HAVING min(value) < max(value)
        UNION ALL
        SELECT {PLUG_KEY_SQL}, splits + 1, avg(value::DOUBLE) FILTER (value <= threshold) AS low,
               avg(value::DOUBLE) FILTER (value > threshold) AS high, (low + high) / 2,
               avg((value > threshold)::INTEGER)
        FROM splitting JOIN loads USING ({PLUG_KEY_SQL}) WHERE splits < 20 GROUP BY {PLUG_KEY_SQL}, splits)
    SELECT * EXCLUDE (splits) FROM splitting WHERE splits = 20"""
