"""Normalize semi-structured payloads into price rows and tag invalid ones with a reject reason."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.cleaning.envelopes import parse_lines
from meterlake.functions import payloads
from meterlake.functions.keys import event_key
from meterlake.functions.numbers import (
    INT32_LIMIT,
    nan_to_null,
    parse_number,
    parse_whole_number,
)
from meterlake.functions.times import parse_time
from meterlake.operators.barrier import with_computed
from meterlake.schemas import PRICES

NEGATIVE_PRICE = "negative_price"
_TEXTS = ("id", "name", "currency", "payment", "customer", "time")


@dataclass(frozen=True)
class PayloadRules:
    """Accepted payload field aliases for each value, in priority order."""

    component_id: tuple[str, ...] = (
        "id_producto",
        "component_id",
        "id",
        "componentId",
        "component_name",
        "producto",
        "nombre",
        "name",
        "codigo",
        "code",
        "sku",
        "product",
        "product_id",
        "item",
        "item_id",
        "componente",
    )
    price: tuple[str, ...] = (
        "precio",
        "price",
        "valor",
        "value",
        "monto",
        "amount",
        "current_price",
        "precio_actual",
        "cost",
        "costo",
        "bid",
        "oferta",
        "importe",
    )
    time: tuple[str, ...] = ("fecreg", "timestamp", "event_timestamp", "fecha", "date")
    name: tuple[str, ...] = ("producto", "component_name", "nombre", "name")
    currency: tuple[str, ...] = ("currency", "moneda")
    units: tuple[str, ...] = ("cantidad",)
    amount: tuple[str, ...] = ("monto",)
    payment_method: tuple[str, ...] = ("forma_pago", "payment_method")
    customer: tuple[str, ...] = ("cliente", "customer")
    default_currency: str = "CLP"

    def field_names(self) -> set[str]:
        """Return all field names referenced by the rules."""
        return {
            name
            for aliases in astuple(self)
            if isinstance(aliases, tuple)
            for name in aliases
        }


DEFAULT_RULES = PayloadRules()


def resolve_source_fields(
    lines_df: DataFrame, rules: PayloadRules = DEFAULT_RULES
) -> DataFrame:
    """Parse Bronze lines and add each value's source field name (``id_field``, etc.)."""
    return parse_lines(lines_df).withColumns(_source_field_columns(rules))


def clean_lines(lines_df: DataFrame, rules: PayloadRules = DEFAULT_RULES) -> DataFrame:
    """Validate every non-blank Bronze line without a shuffle. Bad lines never fail the job.

    Extends :func:`resolve_source_fields` with the Silver price columns, ``time_text`` and
    ``motivo`` (the first failed rule). Exactly one of ``motivo`` and ``event_key`` is null.
    """
    values_df = (
        resolve_source_fields(lines_df, rules)
        .withColumns(_extract_payload_values())
        .withColumns(_values(rules))
    )
    timestamped_df = values_df.withColumn(
        "event_timestamp", parse_time(F.col("time_text"))
    )
    keyed_df = with_computed(
        with_computed(timestamped_df, "motivo", _reject_reason()), "event_key", _key()
    )
    # Convert NaN to null after computing the key, so that a NaN price is hashed as NaN.
    return keyed_df.withColumns(
        {
            "price": nan_to_null("price"),
            "monto": nan_to_null("monto"),
            "cantidad": F.col("cantidad").try_cast("int"),
        }
    )


def get_valid_events(
    lines_df: DataFrame, rules: PayloadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the :func:`clean_lines` rows that are eligible for Gold, including duplicates."""
    return clean_lines(lines_df, rules).filter(F.col("motivo").isNull())


@cache
def _source_field_columns(rules: PayloadRules) -> dict[str, Column]:
    return {
        "id_field": payloads.first_filled(rules.component_id),
        "price_field": payloads.first_filled(rules.price),
        "time_field": payloads.first_set(rules.time),
        "name_field": payloads.first_set(rules.name),
        "currency_field": payloads.first_present(rules.currency),
        "units_field": payloads.first_filled(rules.units),
        "amount_field": payloads.first_filled(rules.amount),
        "payment_field": payloads.first_set_or_last(rules.payment_method),
        "customer_field": payloads.first_set_or_last(rules.customer),
    }


@cache
def _extract_payload_values() -> dict[str, Column]:
    # Parsing numbers in the same step as validation generates a method too large for the JVM
    # to compile.
    return {
        "texts": payloads.get_texts([F.col(f"{name}_field") for name in _TEXTS]),
        "price": payloads.get_number(F.col("price_field"), parse_number),
        "cantidad": payloads.get_number(F.col("units_field"), parse_whole_number),
        "monto": payloads.get_number(F.col("amount_field"), parse_number),
    }


@cache
def _values(rules: PayloadRules) -> dict[str, Column]:
    text_cols = {name: F.col("texts")[index] for index, name in enumerate(_TEXTS)}
    currency_missing = F.col("currency_field").isNull()
    return {
        "component_id": text_cols["id"],
        "component_name": F.coalesce(text_cols["name"], text_cols["id"]),
        "currency": F.when(currency_missing, rules.default_currency).otherwise(
            text_cols["currency"]
        ),
        "forma_pago": text_cols["payment"],
        "cliente": text_cols["customer"],
        "time_text": F.coalesce(text_cols["time"], "received_text"),
    }


@cache
def _key() -> Column:
    key = event_key(F.col("component_id"), F.col("time_text"), F.col("price"))
    return F.when(F.col("motivo").isNull(), key)


@cache
def _reject_reason() -> Column:
    length_violations = [
        F.length(name) > limit
        for name, limit in PRICES.max_lengths.items()
        if name != PRICES.key
    ]
    units = F.col("cantidad")
    units_overflow = (units >= INT32_LIMIT) | (units <= -INT32_LIMIT - 1)
    return (
        F.when(F.col("corrupt"), "corrupt_line")
        .when(
            F.col("component_id").isNull() | F.col("price_field").isNull(),
            "missing_field",
        )
        .when(F.col("price").isNull(), "bad_price")
        .when(F.col("price") < 0, NEGATIVE_PRICE)
        .when(F.col("event_timestamp").isNull(), "bad_time")
        .when(reduce(or_, length_violations, units_overflow), "too_large")
    )
