"""Normalisation of emails, phones, genders, addresses and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email shape used by the format checks: one '@', a non-empty local part, a dot
# somewhere after the '@', and no whitespace anywhere.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]*\.[^@\s]*\z"
# International phone: '+' and 8 to 15 digits.
PHONE_PATTERN = r"^\+[0-9]{8,15}\z"
# Five-digit post code.
POST_CODE_PATTERN = r"^[0-9]{5}\z"
# French mobile number as the producer writes it: +33 and nine digits.
FR_MOBILE_PATTERN = r"^\+33[0-9]{9}\z"
# Amount text accepted as money: digits with up to two decimals, after a decimal
# comma has been read as a point.
MONEY_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"
# Amount text a purchase may carry at all: optional sign, digits, optional
# decimal point or comma and one or two digits.
SIGNED_AMOUNT_PATTERN = r"^-?[0-9]+([.,][0-9]{1,2})?\z"


def norm_email(email: Column) -> Column:
    """Email compared without case or surrounding blanks."""
    return F.lower(F.trim(email))


def email_key(email: Column) -> Column:
    """Normalised email, or null when it holds no '@'."""
    e = norm_email(email)
    return F.when(e.contains("@"), e)


def email_domain(email: Column) -> Column:
    """Text after the last '@', trimmed and lower-cased; null without an '@'."""
    return F.when(email.contains("@"), F.lower(F.trim(F.substring_index(email, "@", -1))))


def phone_key(phone: Column) -> Column:
    """Last nine digits of a phone number, ignoring spaces, signs and prefixes.

    '+33 6 12 34 56 78', '0612345678' and '+33612345678' share one key; fewer
    than nine digits give null.
    """
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(F.length(digits) >= 9, F.substring(digits, -9, 9))


def norm_gender(gender: Column) -> Column:
    """Trimmed, lower-cased gender with the one-letter forms spelled out."""
    g = F.lower(F.trim(gender))
    return F.when(g == "m", F.lit("male")).when(g == "f", F.lit("female")).otherwise(g)


def city_of(address: Column) -> Column:
    """City of '<n> <street>, <city>[, ...]': text after the first ', ' up to the next ','."""
    pos = F.instr(address, ", ")
    after = F.substring_index(F.substr(address, pos + F.lit(2)), ",", 1)
    return F.when(pos > 0, F.trim(after))


def norm_code(code: Column) -> Column:
    """Country or currency code compared without case or surrounding blanks."""
    return F.upper(F.trim(code))


def money(amount: Column) -> Column:
    """Amount text as DECIMAL(18,2), or null unless it is a valid non-negative amount."""
    a = F.regexp_replace(amount, ",", ".")
    return F.when(a.rlike(MONEY_PATTERN), a.try_cast("decimal(18,2)"))
