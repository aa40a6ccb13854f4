"""Column functions that turn delivered text lines into numbers.

All of them are built-in Spark expressions (regular expressions, array
higher-order functions and casts), so parsing runs inside the JVM and never
ships a line to Python.

Token rule: a token is a maximal run of characters that are not ASCII white
space (space, tab, CR, LF, FF, VT).  Commas do not separate tokens.

Number rule: after every comma is deleted, a token is a decimal number when
it is an optional ASCII sign, ASCII digits with an optional point and at
least one digit, and an optional exponent; its value is the nearest double,
and it must be finite.  ``nan``, ``inf``, ``1_0``, ``1d``, ``0x1p3``, a
Unicode minus or full-width digits are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, LF, VT, FF, CR.
TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"
BLANKS = r"[ \t\n\x0B\f\r]"
# Optional sign, digits with an optional point (at least one digit), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Dataset id inside a delivered file name such as landing/ds42/2026-03-01/chunk-1.dat
DATASET_IN_FILE = r"landing/ds([0-9]+)"

REASON_BLANK = "blank"
REASON_ARITY = "arity"
REASON_NOT_A_NUMBER = "not_a_number"
REASON_NOT_FINITE = "not_finite"
REASONS = [REASON_BLANK, REASON_ARITY, REASON_NOT_A_NUMBER, REASON_NOT_FINITE]

_INF = float("inf")


def tokenize(line: Column) -> Column:
    """Whitespace-separated tokens of ``line``; never null for a non-null line."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def strip_commas(tokens: Column) -> Column:
    """Drop leading and trailing commas of every token, keep inner ones."""
    return F.transform(tokens, lambda t: F.regexp_replace(t, r"^,+|,+$", ""))


def remove_commas(tokens: Column) -> Column:
    """Delete every comma of every token (``1,000.5,`` becomes ``1000.5``)."""
    return F.transform(tokens, lambda t: F.replace(t, F.lit(","), F.lit("")))


def is_decimal(token: Column) -> Column:
    return token.rlike(DECIMAL_PATTERN)


def finite(x: Column) -> Column:
    """True when ``x`` is a number other than NaN and plus or minus infinity."""
    return F.coalesce(F.abs(x) < F.lit(_INF), F.lit(False))


def token_to_double(token: Column) -> Column:
    """Nearest double of a decimal token; null when not a number or not finite."""
    value = token.try_cast("double")
    return F.when(is_decimal(token) & finite(value), value)


def to_doubles(tokens: Column) -> Column:
    """Convert comma-free tokens to doubles, null where a token is not a number."""
    return F.transform(tokens, token_to_double)


def line_reason(tokens: Column, n_expected: int = 6) -> Column:
    """Why a tokenised, comma-free line is rejected; null when it is accepted."""
    n = F.size(tokens)
    bad_number = F.exists(tokens, lambda t: ~is_decimal(t))
    overflow = F.exists(tokens, lambda t: ~finite(t.try_cast("double")))
    return (F.when(n == 0, F.lit(REASON_BLANK))
            .when(n != n_expected, F.lit(REASON_ARITY))
            .when(bad_number, F.lit(REASON_NOT_A_NUMBER))
            .when(overflow, F.lit(REASON_NOT_FINITE)))


def plain_characters(line: Column) -> Column:
    """The line with full-width digits, the minus sign and no-break spaces as ASCII characters."""
    return F.translate(line, "０１２３４５６７８９\u2212\u00a0", "0123456789- ")


def comma_separated(line: Column, n_expected: int = 6) -> Column:
    """The numbers of a line cut at every comma; null unless all ``n_expected`` parts are numbers.

    White space must stand next to every comma or to none: a mixture may hide thousands separators.
    """
    parts = F.transform(F.split(line, ","), lambda t: F.regexp_replace(t, f"^{BLANKS}+|{BLANKS}+\\z", ""))
    spaced = F.regexp_count(line, F.lit(f"(?<={BLANKS}),|,(?={BLANKS})"))
    numbers = F.transform(parts, token_to_double)
    plain = (F.size(parts) == n_expected) & spaced.isin(0, n_expected - 1) & F.forall(numbers, lambda x: x.isNotNull())
    return F.when(plain, numbers)


def dataset_of_file(file_name: Column) -> Column:
    """Dataset id written after ``landing/ds`` in a delivered file name."""
    digits = F.regexp_extract(file_name, DATASET_IN_FILE, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def plain_decimal(x: Column, digits: int = 4) -> Column:
    """Render ``x`` rounded half away from zero with exactly ``digits`` decimals.

    Rounds once, never writes an exponent, and writes negative zero as zero.
    """
    text = F.format_string(f"%.{digits}f", x)
    return F.when(text == "-0." + "0" * digits, F.lit("0." + "0" * digits)).otherwise(text)


def round_trip_text(x: Column) -> Column:
    """Decimal text of a double that reads back to the same double."""
    return x.cast("string")
