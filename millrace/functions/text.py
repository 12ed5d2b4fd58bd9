"""Validation and normalization of string columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_replace,
    rtrim,
    substring_index,
    translate,
    when,
)

# A well-formed email address, and a plain decimal number that fits decimal(12,3).
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
READING_PATTERN = r"-?[0-9]{1,9}(\.[0-9]{1,3})?"

MIN_PHONE_DIGITS = 7


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_valid_email(email: Column) -> Column:
    """Check that the entire string is an email address, allowing one trailing newline. Null is invalid."""
    return coalesce(email.rlike(rf"\A{EMAIL_PATTERN}\n?\z"), lit(False))


def mail_domain(email: Column) -> Column:
    """Extract the lowercased domain after the last ``@``. Returns null if there is no ``@``."""
    return when(email.contains("@"), ascii_lower(substring_index(email, "@", -1)))


def normalize_email(email: Column) -> Column:
    """Normalize an email address for matching. Returns null if it is invalid."""
    return when(is_valid_email(email), ascii_lower(rtrim(email, lit("\n"))))


def comparable_phone(phone: Column) -> Column:
    """Strip non-digits from a phone number. Returns null if too few digits remain to identify a person."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def parse_reading(text: Column) -> Column:
    """Parse a plain decimal number exactly. Returns null for units, exponents, decimal commas and non-numeric text."""
    return when(text.rlike(rf"\A{READING_PATTERN}\z"), text.try_cast("decimal(12,3)"))
