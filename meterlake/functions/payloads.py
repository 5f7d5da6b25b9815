"""Look up values in semi-structured payloads by field alias.

These expressions read the columns of a parsed Bronze line. Most lookups only need ``fields``, which
maps each top-level payload field to its text. The line is reparsed only when the JSON type is
ambiguous, as with ``0`` and ``"0"``.

Senders represent missing values in three ways, so each kind of field uses one of these checks:

* **filled**: not absent, null or ``""``, so an id or price of 0 is accepted;
* **set**: filled, and not 0, false, ``[]`` or ``{}``;
* **present**: the key exists, even if its value is null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.json_limits import TOKEN
from meterlake.functions.json_text import is_string
from meterlake.functions.numbers import key_form
from meterlake.operators.barrier import let

_UNSET_TEXTS = ("0", "0.0", "-0.0", "false", "[]", "{}")
_USUAL_NAMES = 2


def first_filled(names: Sequence[str]) -> Column:
    """Return the name of the first field that is not absent, null or an empty string."""
    return _first(names, lambda name: _text(name) != "")


def first_set(names: Sequence[str]) -> Column:
    """Return the name of the first field with a truthy value."""

    def is_set(name: Column) -> Column:
        text = _text(name)
        return F.when(text.isin(*_UNSET_TEXTS), is_string(_value(name))).otherwise(
            text != ""
        )

    return _first(names, is_set)


def first_set_or_last(names: Sequence[str]) -> Column:
    """Return the name of the first field with a truthy value, falling back to the last name."""
    return F.coalesce(*(first_set([name]) for name in names[:-1]), F.lit(names[-1]))


def first_present(names: Sequence[str]) -> Column:
    """Return the name of the first field that exists, even if its value is null."""
    return _first(names, lambda name: F.map_contains_key("fields", name))


def text_of(name: Column) -> Column:
    """Return a field as text. Strings and nulls are unchanged; other values become compact JSON."""
    text = _text(name)

    def normalize_token(token: Column) -> Column:
        # The parser writes 12500000.5 as 1.25000005E7, and 1e400 as the string "Infinity".
        overflowed = token.isin('"Infinity"', '"-Infinity"') & ~F.contains(
            "line_text", token
        )
        return (
            F.when(
                token.rlike(r"\A-?\d\.\d+E"), let(token.try_cast("double"), key_form)
            )
            .when(overflowed, F.btrim(token, F.lit('"')))
            .otherwise(token)
        )

    tokens = F.transform(F.regexp_extract_all(text, F.lit(TOKEN), 0), normalize_token)
    needs_normalization = _may_have_reformatted_number(text) & ~is_string(_value(name))
    return F.when(needs_normalization, F.array_join(tokens, "")).otherwise(text)


def get_texts(names: Sequence[Column]) -> Column:
    """Apply :func:`text_of` to several fields and return the results as an array."""
    texts = [_text(name) for name in names]
    # Higher-order functions are interpreted, so only use transform on rows that may need it.
    normalized = F.transform(F.array(*names), text_of)
    return F.when(
        _may_have_reformatted_number(F.concat_ws(" ", *texts)), normalized
    ).otherwise(F.array(*texts))


def get_number(name: Column, parse: Callable[[Column], Column]) -> Column:
    """Return a field as a double. Accepts JSON numbers, booleans (1 or 0) and parseable strings."""
    value = _value(name)
    non_string_value = F.when(
        name.isNotNull() & ~is_string(value), value.try_cast("double")
    )
    return F.coalesce(parse(_text(name)), non_string_value)


def field_count() -> Column:
    """Count the distinct top-level fields."""
    return F.array_size(F.map_keys("fields"))


def parseable_line() -> Column:
    """Return ``line_text``, or its truncated ``stand_in`` if it may exceed the parser's limits."""
    return F.coalesce("stand_in", "line_text")


def typed_fields() -> Column:
    """Return the top-level fields as a map from name to variant. Requires a second parse."""
    envelope = F.try_parse_json(parseable_line())
    return F.try_variant_get(envelope, "$.payload", "map<string, variant>")


def _first(names: Sequence[str], predicate: Callable[[Column], Column]) -> Column:
    # Inlining the predicate for every name would generate too much code for the JVM to compile,
    # so only the common names are inlined and the rest share one array filter.
    common_names = names[:_USUAL_NAMES]
    rare_names = list(names[_USUAL_NAMES:])
    candidates = [F.when(predicate(name), name) for name in map(F.lit, common_names)]
    if rare_names:
        candidates.append(F.get(F.filter(F.lit(rare_names), predicate), 0))
    return F.coalesce(*candidates)


def _may_have_reformatted_number(text: Column) -> Column:
    """Return whether the parser may have reformatted a number in the text.

    Never returns null: only false short-circuits an AND, whose other operand reparses the line.
    """
    has_exponent = text.contains("E") & text.rlike(r"\d\.\d+E")
    return text.isNotNull() & (has_exponent | text.contains('Infinity"'))


def _text(name: Column) -> Column:
    return F.col("fields")[name]


def _value(name: Column) -> Column:
    return typed_fields()[name]
