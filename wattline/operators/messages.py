"""Serialize readings as JSON messages, and validate and deduplicate messages for storage.

A message is *valid* if its payload is one JSON object with all seven reading fields, each a
number, a numeric string or (except ``id``) null, within the range of its storage type. Integers
are truncated toward zero, ``property`` may be a boolean, and extra keys are ignored.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.binding import bind
from wattline.functions.json_text import (
    parse_flat_numeric_object,
    parse_object,
    quote_numbers,
    to_json_with_nulls,
)
from wattline.functions.numbers import parse_bigint, parse_double
from wattline.plans.bitmaps import to_id_bitmaps, merge_bitmaps, exclude_ids
from wattline.plans.projection import with_columns_once
from wattline.schema import READING_FIELDS, READING_SCHEMA
from wattline.session import checkpoint

# Storage type ranges: an unsigned 32-bit integer, and a signed byte for `property`.
UNSIGNED_RANGE = (0, 4_294_967_295)
PROPERTY_RANGE = (-128, 127)

# Rejection reasons.
MALFORMED = "malformed"
MISSING = "missing"
INVALID = "invalid"
DUPLICATE = "duplicate"

# Error messages returned to senders.
UNREADABLE_ERROR = "Internal server error"
MISSING_FIELD_ERROR = "Missing field: "
STORAGE_ERROR = "Database storage failed"

_ABSENT = math.inf
_INTEGER_FIELDS = [name for name in READING_FIELDS if name != "value"]


def encode_messages(readings: DataFrame, *keep_cols: str) -> DataFrame:
    """Serialize each reading to a JSON ``payload`` with the seven fields in schema order."""
    return readings.select(
        *keep_cols, to_json_with_nulls(F.struct(*READING_FIELDS)).alias("payload")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the seven typed fields (null if not storable) and three validation columns.

    ``malformed`` is true if the payload is not a JSON object. ``missing_field`` is the first absent
    key (an explicit null counts as present) and ``invalid_field`` the first with an invalid value.
    """

    def is_invalid(name: str) -> Column:
        has_invalid_value = F.col(name).isNull() & (_numeric_field(name) != _ABSENT)
        if name == "id":
            return has_invalid_value | (
                F.col("numbers").isNotNull() & _numeric_field(name).isNull()
            )
        return has_invalid_value

    typed_cols = {
        field.name: F.when(_is_storable(field.name), _numeric_field(field.name)).cast(
            field.dataType
        )
        for field in READING_SCHEMA
    }
    validation_cols = {
        "malformed": F.col("numbers").isNull(),
        "missing_field": first_field_where(
            lambda name: _numeric_field(name) == _ABSENT
        ),
        "invalid_field": first_field_where(is_invalid),
    }
    decoded = with_columns_once(_with_numeric_fields(messages), typed_cols)
    return with_columns_once(decoded, validation_cols).drop("numbers")


def check_messages(messages: DataFrame) -> DataFrame:
    """Validate messages, adding the seven typed fields and any rejection ``reason`` and ``field``.

    ``reason`` is malformed, missing or invalid, in that order of precedence.
    """
    reason = (
        F.when(F.col("malformed"), MALFORMED)
        .when(F.col("missing_field").isNotNull(), MISSING)
        .when(F.col("invalid_field").isNotNull(), INVALID)
    )
    field = F.coalesce("missing_field", "invalid_field")
    return decode_messages(messages).select(
        *messages.columns, *READING_FIELDS, reason.alias("reason"), field.alias("field")
    )


def extract_message_ids(messages: DataFrame) -> DataFrame:
    """Extract each payload's ``id`` if it parses as a bigint, even from invalid messages."""
    # Doubles lose precision beyond 2**53, so those few ids are re-parsed from text.
    exact_id = bind(
        F.from_json(quote_numbers(F.col("payload")), "id string")["id"], parse_bigint
    )
    fits_double = F.abs(_numeric_field("id")) < 2**53
    parsed_id = F.when(fits_double, _numeric_field("id").cast("bigint")).when(
        ~fits_double, exact_id
    )
    return with_columns_once(_with_numeric_fields(messages), {"id": parsed_id}).select(
        "id"
    )


def first_field_where(predicate: Callable[[str], Column]) -> Column:
    """Return the name of the first reading field matching ``predicate``, or null if none does."""
    return F.coalesce(*(F.when(predicate(name), name) for name in READING_FIELDS))


def filter_valid_messages(validated: DataFrame) -> DataFrame:
    """Return the rows from `check_messages` that passed validation."""
    return validated.filter(F.col("reason").isNull())


def bad_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, with their rejection reason and raw payload."""
    invalid = check_messages(messages).filter(F.col("reason").isNotNull())
    return invalid.select("message_offset", "reason", "field", "payload")


def deduplicate_messages(
    validated: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Keep the valid message with the lowest offset per id, excluding ids in ``existing``.

    Uses an aggregate rather than a window, so partial aggregation reduces a heavily repeated id
    before the shuffle. Existing ids are shuffled as bitmaps of up to 64 ids per row.
    """
    value_cols = ["sent_at", *READING_FIELDS[1:]]
    deduped = (
        filter_valid_messages(validated)
        .groupBy("id")
        .agg(
            F.min("message_offset").alias("message_offset"),
            *(F.min_by(name, "message_offset").alias(name) for name in value_cols),
        )
    )
    return (
        deduped
        if existing is None
        else exclude_ids(deduped, merge_bitmaps(to_id_bitmaps(existing)))
    )


def rejected_messages(validated: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the messages not in ``accepted``, marking the valid ones as duplicates."""
    rejected = validated.join(
        accepted.select("message_offset"), "message_offset", "left_anti"
    )
    reason = F.coalesce("reason", F.lit(DUPLICATE)).alias("reason")
    return rejected.select("message_offset", "sent_at", reason, "field", "payload")


def ingest_outcomes(
    messages: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return each message's HTTP-style ``status`` and ``error``, and its id if accepted.

    Accepted messages are joined on offset because, unlike the id, it is never skewed.
    """
    validated = checkpoint(check_messages(messages).drop("payload"))
    accepted = deduplicate_messages(validated, existing).select(
        "message_offset", F.col("id").alias("record_id")
    )
    is_accepted = F.col("record_id").isNotNull()
    reason = F.col("reason")
    status = F.when(is_accepted, 200).when(reason == MISSING, 400).otherwise(500)
    error = (
        F.when(reason == MALFORMED, UNREADABLE_ERROR)
        .when(reason == MISSING, F.concat(F.lit(MISSING_FIELD_ERROR), "field"))
        .when(~is_accepted, STORAGE_ERROR)
    )
    return validated.join(accepted, "message_offset", "left").select(
        "message_offset", "record_id", status.alias("status"), error.alias("error")
    )


def _with_numeric_fields(messages: DataFrame) -> DataFrame:
    """Add ``numbers``: the seven fields as doubles, or null if the payload is not a JSON object.

    Explicit nulls stay null, absent keys become infinity, and unparseable values become NaN.
    Integers are truncated as text so that conversion to double cannot round them up.
    """
    payload = F.col("payload")
    fast_path = parse_flat_numeric_object(payload, READING_FIELDS, _INTEGER_FIELDS)
    numbers = F.coalesce(fast_path, _parse_numeric_fields(payload))
    return with_columns_once(messages, {"numbers": numbers})


def _parse_numeric_fields(payload: Column) -> Column:
    def parse_field(name: Column, text: Column) -> Column:
        # String parsing conflates null with an absent key and true with "true", so re-parse those.
        is_absent = ~F.array_contains(F.json_object_keys(payload), name)
        bool_value = F.from_json(payload, "property boolean")["property"].cast("double")
        is_bool = (name == "property") & text.isin("true", "false")
        parsed = F.when(name == "value", parse_double(text)).otherwise(
            parse_bigint(text)
        )
        numeric_value = F.coalesce(F.when(is_bool, bool_value), parsed, F.lit(math.nan))
        return F.when(text.isNotNull(), numeric_value).when(is_absent, _ABSENT)

    def parse_fields(body: Column) -> Column:
        texts = F.array(*(body[name] for name in READING_FIELDS))
        return F.when(
            body.isNotNull(),
            F.zip_with(F.lit(list(READING_FIELDS)), texts, parse_field),
        )

    string_schema = ", ".join(f"{name} string" for name in READING_FIELDS)
    return bind(parse_object(payload, string_schema, quote_numbers), parse_fields)


def _numeric_field(name: str) -> Column:
    return F.col("numbers")[READING_FIELDS.index(name)]


def _is_storable(name: str) -> Column:
    """Check whether the field fits its storage type. Spark orders NaN above any number."""
    if name == "value":
        return F.abs(_numeric_field(name).cast("float")) < math.inf
    min_value, max_value = PROPERTY_RANGE if name == "property" else UNSIGNED_RANGE
    return (_numeric_field(name) > min_value - 1) & (
        _numeric_field(name) < max_value + 1
    )
