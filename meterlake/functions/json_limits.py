"""Validate and truncate JSON that exceeds the limits of Spark's parser.

The parser rejects nesting over 1,000 levels, numbers over 1,000 digits, field names over 50,000
characters and strings over 20 million characters. These expressions avoid both the parser and
recursion. They split the text at brackets and sort the pieces by depth, flattening every array and
object with ``[]`` or ``{}`` as placeholders for nested ones. One regex can then validate them all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.operators.barrier import let

# Shorter text cannot hit a parser limit, even when wrapped in a few extra brackets.
_MIN_OVERSIZED_LENGTH = 1_000
# At these sizes, truncated values still exceed every column limit and numbers still overflow
# to infinity.
_TRUNCATED_DEPTH = 300
_TRUNCATED_DIGITS = 400
_TRUNCATED_CHARACTERS = 1_000
_MAX_NAME_LENGTH = 20_000
_MAX_STRING_LENGTH = 5_000_000

_SPACE = r"[ \t\n\r]*+"
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_STRING = rf'"{_CHARACTER}*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_VALUE = rf"{_SPACE}(?:{_STRING}|{_NUMBER}|true|false|null|\[\]|\{{\}}){_SPACE}"
_MEMBER = rf"{_SPACE}{_STRING}{_SPACE}:{_VALUE}"
_FLAT_ARRAY = rf"\[(?:{_VALUE}(?:,{_VALUE})*+|{_SPACE})\]"
_FLAT_OBJECT = rf"\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}}"
_FLAT_TEXT = rf"\A\[{_VALUE}\](?:{_FLAT_ARRAY}|{_FLAT_OBJECT})*+\z"

_BRACKET = r"[\[\]{}]"
_FROM_BRACKET = rf'{_BRACKET}(?:[^"\[\]{{}}]++|{_STRING})*+'
# Tokenizes valid JSON into strings, numbers and the text between them.
TOKEN = rf'{_STRING}(?:{_SPACE}:)?|{_NUMBER}|[^"0-9-]++'


def may_exceed_limits(text: Column) -> Column:
    """Return whether text is long enough that the parser might reject it even if it is valid."""
    return F.octet_length(text) >= _MIN_OVERSIZED_LENGTH


def is_json_of_any_size(text: Column) -> Column:
    """Return whether text is exactly one JSON value. Much slower than Spark's parser."""

    def validate_pieces(pieces: Column) -> Column:
        flattened = F.array_join(F.sort_array(pieces)["text"], "")
        return (F.array_min(pieces["depth"]) == 1) & flattened.rlike(_FLAT_TEXT)

    is_splittable = _wrap_in_array(text).rlike(rf"\A(?:{_FROM_BRACKET})*+\z")
    return is_splittable & let(_split_at_brackets(text), validate_pieces)


def truncate_to_limits(text: Column) -> Column:
    """Truncate valid, potentially oversized JSON to fit the parser; return null for other text.

    Drops content that is nested too deeply and shortens oversized names, strings and numbers.
    Each top-level payload field of an envelope still parses to the same value, unless it was too
    large for every column, in which case the truncated value is also too large.
    """

    def truncate_token(token: Column) -> Column:
        max_length = F.when(token.endswith(":"), _MAX_NAME_LENGTH).otherwise(
            _MAX_STRING_LENGTH
        )
        prefix = F.regexp_extract(
            token, rf'\A"{_CHARACTER}{{{_TRUNCATED_CHARACTERS}}}+', 0
        )
        suffix = F.when(token.endswith(":"), '":').otherwise('"')
        as_double = F.regexp_replace(
            token.try_cast("double").cast("string"), "Infinity", "1e999"
        )
        return (
            F.when(F.octet_length(token) <= _TRUNCATED_DIGITS, token)
            .when(
                token.rlike(r"\A-?[0-9]++\z"), F.left(token, F.lit(_TRUNCATED_DIGITS))
            )
            .when(token.rlike(r"\A[0-9-]"), as_double)
            .when(~token.startswith('"') | (F.octet_length(token) <= max_length), token)
            .when(prefix == "", token)
            .otherwise(F.concat(prefix, F.md5(token), suffix))
        )

    shallow_pieces = F.filter(
        _split_at_brackets(text), lambda piece: piece["depth"] <= _TRUNCATED_DEPTH
    )
    sorted_pieces = F.sort_array(F.transform(shallow_pieces, _strip_trailing_bracket))
    pruned_text = F.substr(F.array_join(sorted_pieces["text"], ""), F.lit(2))
    tokens = F.regexp_extract_all(pruned_text, F.lit(TOKEN), 0)
    return F.when(
        may_exceed_limits(text)
        & _may_need_truncation(text)
        & is_json_of_any_size(text),
        F.array_join(F.transform(tokens, truncate_token), ""),
    )


def _may_need_truncation(text: Column) -> Column:
    """Return whether text has enough bytes, brackets or consecutive digits to be oversized."""
    many_brackets = rf"\A(?:[^\[{{]*+[\[{{]){{{_TRUNCATED_DEPTH - 1}}}+"
    long_number = rf"(?<![0-9.eE+-])[0-9.eE+-]{{{_TRUNCATED_DIGITS}}}"
    return (
        (F.octet_length(text) > _MAX_NAME_LENGTH)
        | text.rlike(many_brackets)
        | text.rlike(long_number)
    )


def _wrap_in_array(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def _split_at_brackets(text: Column) -> Column:
    """Split text into ``(depth, place, text)`` structs spanning one bracket through the next."""

    def add_depths(pieces: Column) -> Column:
        # The n-th opening bracket (zero-based) follows n opening and place - n closing brackets,
        # which gives its depth. The reverse holds for closing brackets.
        opening = F.filter(pieces, lambda piece: piece["text"].rlike(r"\A[\[{]"))
        closing = F.filter(pieces, lambda piece: piece["text"].rlike(r"\A[\]}]"))
        return F.concat(
            F.transform(
                opening, lambda piece, n: _with_depth(2 * n + 1 - piece["place"], piece)
            ),
            F.transform(
                closing, lambda piece, n: _with_depth(piece["place"] - 2 * n - 1, piece)
            ),
        )

    pattern = rf"\G(?=({_FROM_BRACKET}{_BRACKET})){_FROM_BRACKET}"
    matches = F.regexp_extract_all(_wrap_in_array(text), F.lit(pattern), 1)
    indexed = F.transform(
        matches, lambda piece, n: F.struct(n.alias("place"), piece.alias("text"))
    )
    return let(indexed, add_depths)


def _with_depth(depth: Column, piece: Column) -> Column:
    return F.struct(
        depth.alias("depth"), *(piece[name].alias(name) for name in ("place", "text"))
    )


def _strip_trailing_bracket(piece: Column) -> Column:
    """Strip the trailing bracket shared with the next piece, unless that piece was pruned."""
    text = piece["text"]
    next_is_pruned = (piece["depth"] == _TRUNCATED_DEPTH) & (
        text.endswith("[") | text.endswith("{")
    )
    stripped = F.when(next_is_pruned, text).otherwise(F.left(text, F.length(text) - 1))
    return F.struct(piece["place"].alias("place"), stripped.alias("text"))
