"""Column expressions for validating and splitting JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.json_limits import is_json_of_any_size, may_exceed_limits
from meterlake.operators.barrier import let

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NO_BRACE = rf'[^"{{}}]++|{_STRING}'
_UP_TO_BRACE = rf"\G(?:{_NO_BRACE})*+"
# Maximum object depth matched by a single regex. Deeper objects fall back to brace counting.
_PATTERN_DEPTH = 4
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def is_blank(text: Column) -> Column:
    """Return whether text is empty or contains only whitespace."""
    return ~text.rlike(r"\P{IsWhite_Space}")


def is_json(text: Column) -> Column:
    """Return whether text is exactly one JSON value of any size or depth. Never returns null."""
    wrapped = F.try_parse_json(_wrap_with_sentinel(text))
    sentinel_matches = F.try_variant_get(wrapped, "$.items[1].seal", "string") == _hash(
        text
    )
    is_valid = F.when(sentinel_matches, True).when(
        may_exceed_limits(text), is_json_of_any_size(text)
    )
    return is_valid.otherwise(False)


def parse_with_sentinel(text: Column, fields_ddl: str) -> Column:
    """Parse one JSON object with schema ``fields_ddl``. Extract it with :func:`unwrap_parsed`."""
    schema = f"items array<struct<{fields_ddl}, seal: string>>, unparsed string"
    return F.from_json(_wrap_with_sentinel(text), schema, _STRICT_JSON)


def unwrap_parsed(wrapped: Column, text: Column) -> Column:
    """Return the :func:`parse_with_sentinel` struct, or null unless it covers the entire text."""
    fully_parsed = wrapped["unparsed"].isNull() & (
        F.get(wrapped["items"], 1)["seal"] == _hash(text)
    )
    return F.when(fully_parsed, F.get(wrapped["items"], 0))


def is_string(value: Column) -> Column:
    """Return whether a variant holds a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(type_name.isin("string", "boolean", "array", "object"), type_name)
        .when(type_name == "void", "null")
        .otherwise("number")
    )


def outermost_objects(text: Column) -> Column:
    """Extract the objects not nested in another object from valid JSON, verbatim and in order.

    Equivalent to a depth-first traversal of arbitrarily nested arrays. Object boundaries depend
    only on braces outside strings, so array depth adds no cost.
    """
    pattern = rf"{_UP_TO_BRACE}({_object_pattern(_PATTERN_DEPTH)}|\{{)"

    def fall_back_if_too_deep(matches: Column) -> Column:
        return F.when(F.array_contains(matches, "{"), _count_braces(text)).otherwise(
            matches
        )

    objects = let(F.regexp_extract_all(text, F.lit(pattern), 1), fall_back_if_too_deep)
    return F.when(text.startswith("{") & text.endswith("}"), F.array(text)).otherwise(
        objects
    )


def _wrap_with_sentinel(text: Column) -> Column:
    # Spark's parsers ignore trailing content after the first value. To detect it, wrap the text in
    # an array with its hash as a sentinel, which is second only if the text is a single value.
    return F.concat(
        F.lit('{"items":['), text, F.lit(',{"seal":"'), _hash(text), F.lit('"}]}')
    )


def _hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _object_pattern(depth: int) -> str:
    nested = f"|{_object_pattern(depth - 1)}" if depth > 1 else ""
    return rf"\{{(?:{_NO_BRACE}{nested})*+\}}"


def _count_braces(text: Column) -> Column:
    def build_state(depth: Column, current: Column, objects: Column) -> Column:
        return F.struct(
            depth.alias("depth"), current.alias("current"), objects.alias("objects")
        )

    def update_state(acc: Column, piece: Column) -> Column:
        depth = acc["depth"] + F.when(piece.endswith("{"), 1).otherwise(-1)
        current = F.when(acc["depth"] == 0, "{").otherwise(
            F.concat(acc["current"], piece)
        )
        completed = F.array_append(acc["objects"], current)
        return build_state(
            depth, current, F.when(depth == 0, completed).otherwise(acc["objects"])
        )

    pieces = F.regexp_extract_all(text, F.lit(_UP_TO_BRACE + "[{}]"), 0)
    initial_state = build_state(F.lit(0), F.lit(""), F.array().cast("array<string>"))
    return F.aggregate(pieces, initial_state, update_state)["objects"]
