"""Migrate stored tables to their declared schemas."""

from __future__ import annotations

from meterlake.sources.lake import Lake


def migrate(lake: Lake) -> dict[str, list[str]]:
    """Add missing columns to the Gold and audit tables, and return the added columns by table.

    A price table with the legacy schema gains ``cantidad``, ``monto``, ``forma_pago`` and
    ``cliente``. The migration is idempotent and only changes metadata, so its cost does not
    depend on the row count.
    """
    lake.create_tables()
    tables = (lake.trips, lake.prices, lake.audit)
    return {table.spec.name: table.add_missing_columns() for table in tables}
