"""Column expressions that validate account numbers and addresses to reject false positives.

Each validator expects text that already matches the format and never returns null for such input.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_digit_count(text: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(_extract_digits(text)).between(min_digits, max_digits)


def is_card_number(text: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 0) | (digit == 9), digit).otherwise(digit * 2 % 9)

    return has_digit_count(text, 12, 19) & (
        _digit_sum(F.reverse(_extract_digits(text)), luhn_term) % 10 == 0
    )


def is_routing_number(text: Column) -> Column:
    """Validate a US bank routing number: digits weighted 3, 7, 1 must sum to a multiple of 10."""
    weights = F.array(F.lit(3), F.lit(7), F.lit(1))
    return _digit_sum(text, lambda digit, index: digit * weights[index % 3]) % 10 == 0


def is_iban(text: Column) -> Column:
    """Check for 15 to 34 characters with a valid ISO 13616 mod-97 checksum."""

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    iban = F.replace(text, F.lit(" "))
    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.length(iban).between(15, 34) & (
        F.aggregate(values, F.lit(0), update_remainder) == 1
    )


def is_ip_address(text: Column) -> Column:
    """Check that no IPv4 octet exceeds 255, allowing any number of leading zeros."""
    return F.forall(
        F.split(text, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_social_security_number(text: Column) -> Column:
    """Validate an SSN by rejecting area, group and serial numbers that are never issued."""
    return ~text.rlike(r"^(000|666|9)|-00-|-0000$")


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, index: term_fn(digit.cast("int"), index)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
