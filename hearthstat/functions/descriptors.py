"""Expressions over region descriptors such as ``12180; NY; Rensselaer County; Troy``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Postal codes of the 50 US states, the District of Columbia, the five inhabited territories and
# the three freely associated states, in alphabetical order.
STATE_CODES = tuple("""
    AK AL AR AS AZ CA CO CT DC DE FL FM GA GU HI IA ID IL IN KS KY LA MA MD ME MH MI MN MO MP
    MS MT NC ND NE NH NJ NM NV NY OH OK OR PA PR PW RI SC SD TN TX UT VA VI VT WA WI WV WY
    """.split())

# The lookbehind keeps matching linear-time on long runs of whitespace.
_SURROUNDING_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def tokens(descriptor: Column | str) -> Column:
    """Split a descriptor on semicolons and trim Unicode whitespace from each token, keeping order."""
    return F.transform(
        F.split(descriptor, ";"),
        lambda t: F.regexp_replace(t, _SURROUNDING_WHITESPACE, ""),
    )


def find_first_token(
    descriptor: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the first token that satisfies ``predicate``, or null if none does."""
    return F.get(F.filter(tokens(descriptor), predicate), 0)


def zip_code(text: Column | str) -> Column:
    """Extract the first five consecutive ASCII digits, as a string to preserve leading zeros."""
    return F.regexp_substr(text, F.lit("[0-9]{5}"))


def zip_plus4(text: Column | str) -> Column:
    """Extract the first ZIP+4 code."""
    return F.regexp_substr(text, F.lit("[0-9]{5}-[0-9]{4}"))


def is_state(token: Column) -> Column:
    """Check whether the token exactly matches one of ``STATE_CODES``."""
    return token.rlike(rf"\A(?:{'|'.join(STATE_CODES)})\z")


def is_county(token: Column) -> Column:
    """Check whether the token contains "county", ignoring case."""
    return token.rlike("(?i)county")


def state(descriptor: Column | str) -> Column:
    """Return the first token that is a state code."""
    return find_first_token(descriptor, is_state)


def county_like(descriptor: Column | str) -> Column:
    """Return the first token that names a county or an equivalent (parish, borough, municipio)."""
    return find_first_token(
        descriptor, lambda t: t.rlike("(?i)county|parish|borough|municipio")
    )
