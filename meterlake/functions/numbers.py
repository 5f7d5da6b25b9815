"""Column expressions for parsing, validating and formatting numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.operators.barrier import let

INFINITY = float("inf")
INT32_LIMIT = 2**31

_MAX_EXP_ARGUMENT = 709.0
_SIGNIFICAND_BITS = 53
_MIN_BINARY_EXPONENT = -1074
# 17 digits round-trip any double. A 36-digit value times a factor below 100 fits in decimal(38,0).
_ROUND_TRIP_DIGITS = 17
_EXACT_DIGITS = 36
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_SPACE = r"\p{IsWhite_Space}"
_INTEGER_TEXT = rf"\A{_SPACE}*+[+-]?{_DIGITS}{_SPACE}*+\z"
_NUMBER_TEXT = rf"\A{_SPACE}*+[+-]?(?:{_DECIMAL}|(?i:nan|infinity|inf)){_SPACE}*+\z"
# Allowed by the patterns above but not by a cast: separators, Unicode whitespace and a sign on NaN.
_IGNORED_CHARACTERS = rf"[_{_SPACE}]|[+-](?=[nN])"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < INFINITY


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def finite_exp(value: Column) -> Column:
    """Compute the exponential, clamping the input to avoid overflow and underflow."""
    return F.exp(
        F.least(F.greatest(value, F.lit(-_MAX_EXP_ARGUMENT)), F.lit(_MAX_EXP_ARGUMENT))
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def parse_number(text: Column) -> Column:
    """Parse text such as `` 7.``, ``1e3``, ``1_990`` or ``-inf`` as a double, or null if invalid.

    A plain cast would also accept ``120f`` and ``0x1p3``, which senders never intend as numbers.
    """
    return _parse(text, _NUMBER_TEXT)


def parse_whole_number(text: Column) -> Column:
    """Parse an optionally signed integer string, returning a double to avoid integer overflow."""
    return _parse(text, _INTEGER_TEXT)


def key_form(value: Column) -> Column:
    """Format a double as the canonical string used in hash keys.

    Uses the shortest decimal that round-trips, with at least one fractional digit (``18.0``,
    ``0.0005``, ``12500000.0``), or scientific notation for magnitudes >= 1e16 or < 1e-4
    (``1e+16``, ``2.5e-05``). A plain cast switches to scientific notation at 1e7 and 1e-3.
    """
    magnitude = F.abs(value)
    fixed_point = value.try_cast("decimal(38,21)").cast("string")
    return (
        F.when(
            (magnitude < 1e7) & ((magnitude >= 1e-3) | (magnitude == 0)),
            value.cast("string"),
        )
        .when(
            (magnitude < 1e16) & (magnitude >= 1e-4),
            F.regexp_replace(fixed_point, r"(?<=\d)0+$", ""),
        )
        .when(magnitude < INFINITY, _exponent_form(value))
        .when(F.isnan(value), "nan")
        .otherwise(F.replace(value.cast("string"), F.lit("Infinity"), F.lit("inf")))
    )


def _parse(text: Column, pattern: str) -> Column:
    cleaned = F.regexp_replace(text, _IGNORED_CHARACTERS, "")
    return F.when(
        text.rlike(pattern),
        F.coalesce(text.try_cast("double"), cleaned.try_cast("double")),
    )


def _exponent_form(value: Column) -> Column:
    """Format a double in the shortest scientific notation that round-trips.

    Before Java 19, the JVM does not always produce the shortest or closest representation.
    """
    magnitude = F.abs(value)
    sign = F.when(value < 0, "-").otherwise("")

    def find_shortest(digits: Column) -> Column:
        leading = F.left(digits, F.lit(_ROUND_TRIP_DIGITS)).cast("double")
        decimal_pos = (
            F.round(F.log10(magnitude) - F.log10(leading)).cast("int")
            + _ROUND_TRIP_DIGITS
        )

        def format_candidate(attempt: Column) -> Column:
            # At each precision, try rounding to nearest first, then in the opposite direction.
            precision = F.shiftright(attempt, 1)
            head = F.left(digits, precision).cast("bigint")
            tail = F.rtrim(F.substr(digits, precision + 1), F.lit("0"))
            round_up = (tail > "5") | ((tail == "5") & (head % 2 == 1))
            rounded = (head + (round_up != (attempt % 2 == 1)).cast("int")).cast(
                "string"
            )
            return let(
                rounded,
                lambda text: _scientific(
                    text, decimal_pos - precision + F.length(text) - 1
                ),
            )

        candidates = F.transform(
            F.sequence(F.lit(2), F.lit(2 * _ROUND_TRIP_DIGITS + 1)), format_candidate
        )
        return F.get(
            F.filter(candidates, lambda text: text.cast("double") == magnitude), 0
        )

    return F.concat(sign, let(_leading_digits(magnitude), find_shortest))


def _scientific(digits: Column, exponent: Column) -> Column:
    significand = F.regexp_replace(F.rtrim(digits, F.lit("0")), r"(?<=\A.)(?=.)", ".")
    return F.format_string("%se%+03d", significand, exponent)


def _leading_digits(magnitude: Column) -> Column:
    """Compute the leading decimal digits of a double.

    A double equals m * 2^k for an integer m. For negative k, it has the same digits as m * 5^-k.
    """
    exponent = F.greatest(
        F.floor(F.log2(magnitude)) - _SIGNIFICAND_BITS, F.lit(_MIN_BINARY_EXPONENT)
    )
    significand = (magnitude / F.pow(2.0, exponent)).cast("bigint").cast("string")

    def multiply_and_truncate(digits: Column, factor: Column) -> Column:
        product = (digits.cast("decimal(38,0)") * factor).cast("string")
        return F.left(product, F.lit(_EXACT_DIGITS))

    factors = F.array_repeat(
        F.when(exponent < 0, 5).otherwise(2), F.abs(exponent).cast("int")
    )
    return F.aggregate(
        factors, F.rpad(significand, _EXACT_DIGITS, "0"), multiply_and_truncate
    )
