"""Parse CSV lines whose schema is determined by each file's header.

``from_csv`` requires a fixed schema and silently accepts unclosed quotes, so it cannot validate
exports whose column order varies between files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+'
_FIELD_AND_COMMA = rf"\G({_FIELD}),"
_LINE = rf"\A(?:(?:{_FIELD}),)*+\z"
_QUOTED_FIELD = r'\A"([^"]*+(?:""[^"]*+)*+)"([^,]*+)'


def split_fields(line: Column) -> Column:
    """Split ``line`` into fields, preserving quotes. Return null if a quote is unclosed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(_LINE),
        F.regexp_extract_all(terminated, F.lit(_FIELD_AND_COMMA), 1),
    )


def unquote(field: Column) -> Column:
    """Unquote a field from `split_fields`, preserving any text after the closing quote."""
    quoted_text, suffix = (
        F.regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    text = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), text).otherwise(field)


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only spaces."""
    return F.trim(text) == ""
