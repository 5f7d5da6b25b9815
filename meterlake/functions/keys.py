"""Deterministic hash keys for trips, price events and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.numbers import key_form
from meterlake.functions.times import format_timestamp


def trip_key(
    vendor: Column, pickup: Column, origin: Column, destination: Column, fare: Column
) -> Column:
    """Compute the trip key as the MD5 of a string like ``2|2026-02-09 07:05:00|87|31|18.0``."""
    return _digest(
        vendor, format_timestamp(pickup), origin, destination, key_form(fare)
    )


def event_key(component_id: Column, time_text: Column, price: Column) -> Column:
    """Compute the event key as the MD5 of a string like ``MEM-11|2026-03-28 16:33:52|35.5``.

    The raw timestamp string is hashed, so the same instant in two formats yields different keys.
    """
    return _digest(component_id, time_text, key_form(price))


def receipt_id(message_id: Column, received_at: Column, position: Column) -> Column:
    """Generate the UUID of a message (position 0) or its n-th event.

    The UUID is name-based rather than random, so task retries, batch replays and receipts
    issued later all produce the same id.
    """
    uuid_text = _digest(message_id, F.unix_micros(received_at), position)
    # Working right to left, insert the hyphens and overwrite the variant and version digits.
    for offset, replacement in ((21, "-"), (17, "-8"), (13, "-3"), (9, "-")):
        uuid_text = F.overlay(
            uuid_text, F.lit(replacement), offset, len(replacement) - 1
        )
    return uuid_text


def _digest(*cols: Column) -> Column:
    return F.md5(F.concat_ws("|", *(col.cast("string") for col in cols)))
