"""Parsing and splitting of raw CSV exports, given as ``file_name``, ``line_no`` and ``line_text``.

Line 1 of each file is its header, and fields are resolved by header name. Parsing line by line
keeps a malformed row from failing the whole file and lets it be reported with its exact location.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.binding import bind
from wattline.functions.csv_text import is_blank, split_fields, unquote
from wattline.functions.numbers import floor_to, parse_bigint, parse_double
from wattline.operators.messages import first_field_where
from wattline.plans.lookups import Lookup
from wattline.plans.ordering import split_contiguous
from wattline.plans.projection import with_columns_once
from wattline.schema import READING_FIELDS

LINE_ORDER = ("file_name", "line_no")
DEFAULT_PARTS = 5

# Reason codes for rows that fail to parse.
BAD_HEADER = "header"
BAD_SHAPE = "shape"
BAD_NUMBER = "number"

_LINES_PER_CHUNK = 100_000

# Number formats that a plain cast parses exactly. Eighteen digits always fit in a bigint.
_PLAIN_INTEGER = "-?[0-9]{1,18}+"
_PLAIN_DECIMAL = _PLAIN_INTEGER + r"(?:\.[0-9]++)?+"


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its ``header``."""
    first_lines = lines.filter(F.col("line_no") == 1)
    return first_lines.select("file_name", F.col("line_text").alias("header"))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and blank lines."""
    return lines.filter((F.col("line_no") != 1) & ~is_blank(F.col("line_text")))


def extract_data_rows(lines: DataFrame) -> DataFrame:
    """Join each line from `filter_data_lines` to the column layout from its file's header.

    ``field_count`` is the number of header fields, and ``positions`` holds the 1-based index of
    each reading field in the header, or 0 if it is missing. Both are null without a header.
    """
    field_names = F.transform(split_fields(F.col("header")), unquote)
    positions = [F.array_position("names", name).cast("int") for name in READING_FIELDS]
    layouts = (
        extract_headers(lines)
        .select("file_name", field_names.alias("names"))
        .withColumns(
            {"field_count": F.array_size("names"), "positions": F.array(*positions)}
        )
        .drop("names")
    )
    chunk_start = floor_to("line_no", _LINES_PER_CHUNK)
    return Lookup(layouts, ["file_name"]).attach(
        filter_data_lines(lines), chunk_start, "left"
    )


def split_exports(df: DataFrame, num_parts: int = DEFAULT_PARTS) -> DataFrame:
    """Split the rows of all files into contiguous parts, ordered by file name and line number.

    Accepts the output of `filter_data_lines` or `extract_data_rows`.
    """
    return split_contiguous(df, LINE_ORDER, num_parts)


def coerce_readings(df: DataFrame) -> DataFrame:
    """Add the seven typed reading fields, plus ``reason`` and ``field`` for invalid rows.

    Expects the output of `extract_data_rows`. ``value`` is a double and may be blank. The other
    fields are truncated toward zero to a bigint. Storage limits are validated later, at ingest.
    """
    tokenized = with_columns_once(df, {"fields": split_fields(F.col("line_text"))})
    reading = F.coalesce(_parse_plain_reading(), _parse_general_reading())
    parsed = with_columns_once(tokenized, {"reading": reading}).select(
        *tokenized.columns, "reading.*"
    )

    def is_invalid(name: str) -> Column:
        null_allowed = (
            is_blank(unquote(_field(name))) if name == "value" else F.lit(False)
        )
        return F.col(name).isNull() & ~null_allowed

    missing_field = first_field_where(lambda name: F.zeroifnull(_position(name)) == 0)
    field_count_mismatch = ~F.array_size("fields").eqNullSafe(F.col("field_count"))
    invalid_field = first_field_where(is_invalid)
    error_cols = {
        "reason": F.when(missing_field.isNotNull(), BAD_HEADER)
        .when(field_count_mismatch, BAD_SHAPE)
        .when(invalid_field.isNotNull(), BAD_NUMBER),
        "field": F.coalesce(
            missing_field, F.when(~field_count_mismatch, invalid_field)
        ),
    }
    passthrough_cols = df.drop("field_count", "positions").columns
    return with_columns_once(parsed, error_cols).select(
        *passthrough_cols, *READING_FIELDS, *error_cols
    )


def filter_valid_rows(coerced: DataFrame) -> DataFrame:
    """Return the rows from `coerce_readings` that parsed successfully."""
    return coerced.filter(F.col("reason").isNull())


def bad_rows(coerced: DataFrame) -> DataFrame:
    """Return the invalid rows from `coerce_readings` with their location, error and raw text."""
    invalid_rows = coerced.filter(F.col("reason").isNotNull())
    return invalid_rows.select(*LINE_ORDER, "reason", "field", "line_text")


def _parse_plain_reading() -> Column:
    """Parse the seven fields if all are plain numbers, else return null.

    This is the fast path: a typical row needs only one regex match.
    """
    raw_fields = {name: _field(name) for name in READING_FIELDS}
    pattern = ",".join(
        _PLAIN_DECIMAL if name == "value" else _PLAIN_INTEGER for name in raw_fields
    )
    parsed_fields = (
        field.cast("double" if name == "value" else "bigint").alias(name)
        for name, field in raw_fields.items()
    )
    return F.when(
        F.concat_ws(",", *raw_fields.values()).rlike(rf"\A{pattern}\z"),
        F.struct(*parsed_fields),
    )


def _parse_general_reading() -> Column:
    """Parse the seven fields in any numeric format, returning null for each non-numeric field.

    The integer fields share one parser in a loop. Inlining it per field would make the generated
    method too large for the JVM to JIT-compile, so every row would run in the interpreter.
    """

    def build_reading(integers: Column) -> Column:
        parsed_fields = {
            name: integers[index] for index, name in enumerate(READING_FIELDS)
        }
        parsed_fields["value"] = parse_double(unquote(_field("value")))
        return F.struct(*(field.alias(name) for name, field in parsed_fields.items()))

    raw_fields = F.transform(
        "positions", lambda position: unquote(F.get("fields", position - 1))
    )
    return bind(F.transform(raw_fields, parse_bigint), build_reading)


def _field(name: str) -> Column:
    return F.get("fields", _position(name) - 1)


def _position(name: str) -> Column:
    return F.col("positions")[READING_FIELDS.index(name)]
