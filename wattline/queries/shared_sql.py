"""DuckDB CTEs and SQL fragments shared across queries."""

from wattline.schema import PLUG_KEY, READING_FIELDS

PLUG_KEY_SQL = ", ".join(PLUG_KEY)
READING_FIELDS_SQL = ", ".join(READING_FIELDS)


def number_sql(text_expr: str) -> str:
    """Return SQL that parses ``text_expr`` as a finite double, yielding null if invalid."""
    pattern = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"
    number = f"TRY_CAST({text_expr} AS DOUBLE)"
    is_number = f"regexp_full_match({text_expr}, '{pattern}') AND isfinite({number})"
    return f"CASE WHEN {is_number} THEN {number} END"


def shard_sql(num_shards: int) -> str:
    """Return SQL that hashes the row's id to a shard number."""
    return f"(('0x' || substr(md5(id::VARCHAR), 1, 8))::BIGINT % {num_shards})::INTEGER"


def percentile_sql(column: str, quantile: float) -> str:
    """Return SQL for an interpolated percentile. ``quantile_cont`` can differ in the last bit."""
    sorted_values = f"list({column} ORDER BY {column} NULLS LAST)"
    position = f"((count({column}) - 1) * {quantile}::DOUBLE)"
    low, high = (
        f"{sorted_values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    weight = f"({position} - floor({position}))"
    return f"""CASE WHEN {weight} < 0.5 THEN {low} + ({high} - {low}) * {weight}
                    ELSE {high} - ({high} - {low}) * (1 - {weight}) END"""


def summary_sql(column: str) -> str:
    """Return SQL aggregates for the mean, population stddev, min, max, p90, p95 and p99."""
    return f"""
        avg({column}) AS mean, stddev_pop({column}) AS std_dev,
        min({column}) AS min, max({column}) AS max, {percentile_sql(column, 0.9)} AS p90,
        {percentile_sql(column, 0.95)} AS p95, {percentile_sql(column, 0.99)} AS p99"""


def box_sql(table: str, by: str, column: str, outlier_agg: str) -> str:
    """Return SQL for box-plot statistics. ``outlier_agg`` may use ``x`` and ``is_outlier``."""
    return f"""
    SELECT {by}, q1, median, q3,
           least(min(x) FILTER (x >= low), q1) AS whisker_low,
           greatest(max(x) FILTER (x <= high), q3) AS whisker_high, {outlier_agg}
    FROM (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
                 x < low OR x > high AS is_outlier
          FROM (SELECT {by}, unnest(list({column})) AS x, {percentile_sql(column, 0.25)} AS q1,
                       {percentile_sql(column, 0.5)} AS median, {percentile_sql(column, 0.75)} AS q3
                FROM {table} GROUP BY {by}))
    GROUP BY {by}, q1, median, q3"""


def _pivoted_fields(**type_overrides: str) -> str:
    """Return SQL aggregates that pivot per-field ``number`` rows into the seven reading columns."""
    field_types = dict.fromkeys(READING_FIELDS, "BIGINT") | type_overrides
    return ", ".join(
        f"TRY_CAST(max(number) FILTER (name = '{name}' AND fits) AS {sql_type}) AS {name}"
        for name, sql_type in field_types.items()
    )


_FIELD_NAMES = f"unnest({list(READING_FIELDS)}) AS name, unnest(range(7)) AS field_no"

# Truncate numbers without an exponent as strings so the cast cannot round to the next integer.
_TRUNCATED = """CASE WHEN parsed IS NULL OR regexp_matches(text, '[eE]') THEN trunc(parsed)
                     ELSE split_part(text, '.', 1)::DOUBLE END"""

_WITH_QUOTED_NUMBERS = r"""regexp_replace(body, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g')"""

KNOWN_LOADS_CTE = """
    known_loads AS (SELECT * FROM shard_readings WHERE property = 1 AND value IS NOT NULL)"""

COMPLETE_READINGS_CTE = """
    complete AS (
        SELECT * FROM shard_readings
        WHERE property IN (0, 1) AND timestamp IS NOT NULL AND value IS NOT NULL
          AND house_id IS NOT NULL AND household_id IS NOT NULL AND plug_id IS NOT NULL)"""

SERIES_CTE = f"""{COMPLETE_READINGS_CTE},
    series AS (
        SELECT *, lag(timestamp) OVER w AS previous_timestamp, lag(value) OVER w AS previous_value,
               value::DOUBLE - previous_value::DOUBLE AS step,
               CASE WHEN step NOTNULL THEN least(timestamp - previous_timestamp, 7200) END AS held
        FROM (SELECT {PLUG_KEY_SQL}, property, timestamp, max(value) AS value FROM complete GROUP BY ALL)
        WINDOW w AS (PARTITION BY {PLUG_KEY_SQL}, property ORDER BY timestamp)),
    loads AS (SELECT * FROM series WHERE property = 1),
    works AS (SELECT * FROM series WHERE property = 0)"""

HOURLY_LOAD_CTE = f"""{SERIES_CTE},
    plug_hours AS (
        SELECT {PLUG_KEY_SQL}, timestamp // 3600 * 3600 AS hour_start, avg(value::DOUBLE) AS plug_load
        FROM loads GROUP BY ALL),
    house_hours AS (
        SELECT house_id, hour_start, hour_start // 86400 * 86400 AS day_start,
               sum(plug_load) AS house_load, count(*) AS plugs
        FROM plug_hours GROUP BY ALL)"""

MESSAGES_CTE = f"""
    objects AS (
        SELECT message_offset, sent_at, payload,
               CASE WHEN NOT json_valid(payload) THEN NULL
                    WHEN json_type(payload) = 'OBJECT' AND NOT regexp_matches(
                        regexp_replace(payload, '"([^"\\\\]|\\\\.)*"', '""', 'g'),
                        '(?i)nan|inf|,\\s*[}}\\]]') THEN payload END AS body
        FROM sensor_messages),
    message_fields AS (
        SELECT *, json_type(body, '$.' || name) AS kind, quoted ->> ('$.' || name) AS text,
               {number_sql("text")} AS parsed,
               CASE WHEN name = 'property' AND kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE
                    WHEN name = 'value' THEN parsed ELSE {_TRUNCATED} END AS number,
               CASE WHEN kind = 'NULL' THEN name <> 'id'
                    WHEN name = 'value' THEN isfinite(TRY_CAST(number AS FLOAT))
                    WHEN name = 'property' THEN number BETWEEN -128 AND 127
                    ELSE number BETWEEN 0 AND 4294967295 END AS fits
        FROM (SELECT *, {_FIELD_NAMES}
              FROM (SELECT *, {_WITH_QUOTED_NUMBERS} AS quoted FROM objects))),
    checked AS (
        SELECT *, CASE WHEN body IS NULL THEN 'malformed' WHEN absent IS NOT NULL THEN 'missing'
                       WHEN faulty IS NOT NULL THEN 'invalid' END AS reason,
               CASE WHEN body IS NOT NULL THEN coalesce(absent, faulty) END AS field
        FROM (SELECT message_offset, sent_at, payload, body,
                     {_pivoted_fields(value="FLOAT", property="INTEGER")},
                     arg_min(name, field_no) FILTER (kind IS NULL) AS absent,
                     arg_min(name, field_no) FILTER (kind NOTNULL AND fits IS NOT TRUE) AS faulty
              FROM message_fields GROUP BY message_offset, sent_at, payload, body)),
    first_valid AS (
        SELECT * FROM checked WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_offset) = 1)"""

_CSV_FIELD = """(?:"(?:[^"]|"")*")?(?:[^,"][^,]*)?"""

EXPORT_CTES_SQL = f"""
    split_lines AS (
        SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD},)*') THEN [
                      replace(regexp_replace(cell, '^"((?:[^"]|"")*)"', '\\1'), '""', '"')
                      FOR cell IN regexp_extract_all(line_text || ',', '({_CSV_FIELD}),', 1)
                  ] END AS cells
        FROM export_lines),
    row_fields AS (
        SELECT *, list_position(header, name) AS place, cells[place] AS text,
               {number_sql("text")} AS parsed,
               CASE WHEN name = 'value' THEN parsed ELSE {_TRUNCATED} END AS number,
               CASE WHEN name = 'value' THEN number IS NOT NULL OR trim(text, ' ') = ''
                    ELSE TRY_CAST(number AS BIGINT) IS NOT NULL END AS fits
        FROM (SELECT d.*, h.cells AS header, {_FIELD_NAMES}
              FROM split_lines d LEFT JOIN split_lines h
                ON h.file_name = d.file_name AND h.line_no = 1
              WHERE d.line_no <> 1 AND trim(d.line_text, ' ') <> '')),
    typed_rows AS (
        SELECT *, CASE WHEN lacking IS NOT NULL THEN 'header' WHEN misshapen THEN 'shape'
                       WHEN unusable IS NOT NULL THEN 'number' END AS reason,
               coalesce(lacking, CASE WHEN NOT misshapen THEN unusable END) AS field
        FROM (SELECT file_name, line_no, line_text, {_pivoted_fields(value="DOUBLE")},
                     arg_min(name, field_no) FILTER (place IS NULL) AS lacking,
                     bool_or(len(cells) IS DISTINCT FROM len(header)) AS misshapen,
                     arg_min(name, field_no) FILTER (fits IS NOT TRUE) AS unusable
              FROM row_fields GROUP BY file_name, line_no, line_text))"""
