"""Strict JSON parsing and null-preserving JSON serialization."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.binding import bind

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "end_of_text"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_INTEGER = r"-?+(?:0|[1-9][0-9]{0,99}+)"
_FINITE_NUMBER = _INTEGER + r"(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]{1,2}+)?+"


def is_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one strictly valid JSON object.

    ``from_json`` ignores everything after the first value. To detect trailing text, the object
    is wrapped in an array, followed by a sentinel element containing a hash of the text. The
    sentinel is parsed as the second element only if there is no trailing content.
    """
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_KEY}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )

    def has_object_and_sentinel(elements: Column) -> Column:
        obj = F.get(elements, 0)
        sentinel = F.get(elements, 1)
        return (
            (F.size(elements) == 2)
            & obj.isNotNull()
            & (sentinel[_SENTINEL_KEY] == checksum)
        )

    parsed = F.from_json(
        wrapped_json, f"array<struct<{_SENTINEL_KEY} bigint>>", _STRICT
    )
    return bind(parsed, has_object_and_sentinel).eqNullSafe(True)


def parse_object(
    text: Column,
    schema: str,
    preprocess: Callable[[Column], Column] = lambda text: text,
) -> Column:
    """Parse ``text`` into a struct with the DDL ``schema``, or return null if `is_object` fails.

    Syntax is validated separately because ``from_json`` tolerates malformed strings in a field.
    Fields are then parsed from ``preprocess(text)``. Values of the wrong type are skipped, so the
    last duplicate key is only guaranteed to take precedence for string fields, which accept any
    value as JSON text.
    """
    return F.when(is_object(text), F.from_json(preprocess(text), schema, _STRICT))


def quote_numbers(text: Column) -> Column:
    """Quote every number in valid JSON so that the parser preserves its exact digits."""
    return F.regexp_replace(text, rf"{_STRING}|(-?[0-9][0-9.eE+-]*+)", '"$1$2"')


def mark_strings(text: Column) -> Column:
    """Prefix keys and strings in valid JSON with ``_`` to distinguish them from other types."""
    return F.regexp_replace(text, _STRING, '"_$1"')


def parse_flat_numeric_object(
    text: Column, keys: Sequence[str], integer_keys: Sequence[str] = ()
) -> Column:
    """Extract the values of a single-line numeric JSON object with exactly ``keys``, in order.

    Values for ``integer_keys`` must be integer literals. Return null for any other input. This
    fast path is much cheaper than `parse_object`.
    """
    value_patterns = {
        key: _INTEGER if key in integer_keys else _FINITE_NUMBER for key in keys
    }
    members_pattern = ", ?+".join(
        f'"{key}": ?+{pattern}' for key, pattern in value_patterns.items()
    )
    values = F.regexp_extract_all(text, F.lit(":([^,}]++)"), 1).cast("array<double>")
    return F.when(text.rlike(rf"\A\{{{members_pattern}\}}\z"), values)


def to_json_with_nulls(value: Column) -> Column:
    """Serialize ``value`` to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
