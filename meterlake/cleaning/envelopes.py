"""The Bronze line format: one JSON envelope with ``event_id``, ``received_at`` and ``payload``.

Envelopes written here also include ``message_id`` and ``event_no``. Multiple tasks write each
hourly partition concurrently, so line order does not reflect arrival order.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.cleaning.messages import split
from meterlake.functions.json_limits import truncate_to_limits
from meterlake.functions.json_text import (
    is_blank,
    is_string,
    parse_with_sentinel,
    unwrap_parsed,
)
from meterlake.functions.payloads import parseable_line
from meterlake.functions.times import hour_partition_columns, parse_time, utc_text
from meterlake.operators.barrier import with_computed
from meterlake.session import configure

_ENVELOPE_FIELDS = (
    "event_id: variant, received_at: string, message_id: string, event_no: string,"
    " payload: map<string, string>"
)


def to_bronze_lines(messages_df: DataFrame) -> DataFrame:
    """Explode messages into one ``line_text`` per event, with its ``dt`` and ``hour`` partition."""
    return add_arrival_columns(messages_df).select(
        F.explode(bronze_lines()).alias("line_text"), "dt", "hour"
    )


def add_arrival_columns(messages_df: DataFrame) -> DataFrame:
    """Split messages and derive ``received_text``, ``dt`` and ``hour`` from the arrival time."""
    received_at = F.col("received_at")
    return split(messages_df).withColumns(
        {"received_text": utc_text(received_at), **hour_partition_columns(received_at)}
    )


def bronze_lines() -> Column:
    """Build an array of envelopes, one per payload, from :func:`add_arrival_columns` output.

    Payloads are preserved verbatim, except that line breaks become spaces. This is safe because
    JSON only allows raw line breaks as whitespace.
    """

    def build_envelope(payload: Column, index: Column) -> Column:
        for line_break in "\r\n":
            payload = F.replace(payload, F.lit(line_break), F.lit(" "))
        return F.concat(
            F.lit('{"event_id":"'),
            F.col("event_ids")[index],
            F.lit('","received_at":"'),
            F.col("received_text"),
            F.lit('","message_id":'),
            F.col("message_id").cast("string"),
            F.lit(',"event_no":'),
            (index + 1).cast("string"),
            F.lit(',"payload":'),
            payload,
            F.lit("}"),
        )

    return F.transform("events", build_envelope)


def raw_payload_text() -> Column:
    """Extract the raw payload from a line written by :func:`to_bronze_lines`."""
    return F.regexp_extract("line_text", r'(?s),"payload":(.*)\}\z', 1)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the envelope in each ``line_text``, skipping blank lines and keeping other columns.

    Adds a ``corrupt`` flag. Valid envelopes also get ``event_id``, ``received_at``,
    ``received_text`` (the raw timestamp string), ``fields`` (each top-level payload field as a
    string) and, if present, ``message_id`` and ``event_no``.
    """
    configure(lines_df.sparkSession)
    df = lines_df.filter(~is_blank(F.col("line_text")))
    truncated, wrapped, envelope, received_at = _parsing_steps()
    df = df.withColumn("stand_in", truncated).withColumn("line", wrapped)
    df = with_computed(with_computed(df, "line", envelope), "received_at", received_at)
    return df.withColumns(_envelope_columns()).drop("line")


@cache
def _parsing_steps() -> tuple[Column, Column, Column, Column]:
    """Build the expressions that parse a line. ``received_at`` is null for invalid envelopes."""
    text = parseable_line()
    well_formed = is_string(F.col("line.event_id")) & F.col("line.payload").isNotNull()
    return (
        truncate_to_limits(F.col("line_text")),
        parse_with_sentinel(text, _ENVELOPE_FIELDS),
        unwrap_parsed(F.col("line"), text),
        F.when(well_formed, parse_time(F.col("line.received_at"))),
    )


@cache
def _envelope_columns() -> dict[str, Column]:
    columns = {
        "event_id": F.col("line.event_id").cast("string"),
        "received_text": F.col("line.received_at"),
        "fields": _deduplicate_map_keys(F.col("line.payload")),
        "message_id": F.col("line.message_id").try_cast("bigint"),
        "event_no": F.col("line.event_no").try_cast("int"),
    }
    is_corrupt = F.col("received_at").isNull()
    return {"corrupt": is_corrupt} | {
        name: F.when(~is_corrupt, value) for name, value in columns.items()
    }


def _deduplicate_map_keys(parsed_map: Column) -> Column:
    """Keep the last occurrence of each map key, since the parser retains duplicate keys."""
    keys = F.map_keys(parsed_map)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    deduplicated = F.map_from_entries(
        F.filter(F.map_entries(parsed_map), is_last_occurrence)
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), parsed_map).otherwise(
        deduplicated
    )
