"""The cleaning rules in DuckDB SQL, as common table expressions for the reference queries."""

from __future__ import annotations


def _format_timestamp(timestamp: str, separator: str) -> str:
    formatted = f"strftime({timestamp}, '%Y-%m-%d{separator}%H:%M:%S.%f')"
    return f"replace({formatted}, '.000000', '')"


def _parse_timestamp(text: str) -> str:
    hour_pattern = "([01][0-9]|2[0-3])"
    time_pattern = (
        rf"[T ]{hour_pattern}:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]{hour_pattern}:[0-5]\d)?"
    )
    matches_format = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d({time_pattern})?')"
    return f"if({matches_format} AND {text} >= '0001', try_cast({text} AS TIMESTAMPTZ), NULL)"


def _parse_number(value: str, pattern: str) -> str:
    trimmed = rf"regexp_replace({value} ->> '$', '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
    return f"""CASE
        WHEN json_type({value}) = 'BOOLEAN' THEN if({value}::VARCHAR = 'true', 1.0, 0.0)::DOUBLE
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value}::VARCHAR::DOUBLE
        WHEN regexp_full_match({trimmed}, '(?i)[+-]?({pattern})')
            THEN replace({trimmed}, '_', '')::DOUBLE
    END"""


def _find_first_field(names: str, excluded: str) -> str:
    return f"""list_filter(
        regexp_extract_all('{names}', '\\w+'), lambda name: fields[name]::VARCHAR NOT IN ({excluded})
    )[1]"""


_DIGITS = r"\d+(_\d+)*"
_DECIMAL = (
    rf"({_DIGITS}(\.({_DIGITS})?)?|\.{_DIGITS})(e[+-]?{_DIGITS})?|nan|inf|infinity"
)
_EMPTY_VALUES = """'null', '""'"""
_FALSY_VALUES = f"{_EMPTY_VALUES}, '0', '0.0', '-0.0', 'false', '[]', '{{}}'"
_ID_FIELDS = """id_producto component_id id componentId component_name producto nombre name
    codigo code sku product product_id item item_id componente"""
_PRICE_FIELDS = """precio price valor value monto amount current_price precio_actual
    cost costo bid oferta importe"""


def nan_to_null(column: str) -> str:
    """Return a SQL expression that replaces NaN with null."""
    return f"if(isnan({column}), NULL, {column})"


def is_valid_json(text: str) -> str:
    """Return a SQL predicate for strict JSON. DuckDB's own check allows trailing commas and NaN."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    )
    return f"coalesce(json_valid({text}) AND NOT {has_nonstandard_syntax}, false)"


NOT_BLANK = r"regexp_matches(line_text, '[^\s\pZ\x0b\x85]')"
LOAD_TIME = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"

PRICE_COLUMNS = """event_key, component_id, component_name, price, currency, cantidad, monto,
    forma_pago, cliente, event_timestamp, received_at"""

# Defines checked_trips (with motivo), valid_trips (with trip_key) and silver_trips.
CLEAN_TRIPS_SQL = f"""
checked_trips AS (
    SELECT *, CASE
        WHEN strftime(tpep_pickup_datetime, '%Y-%m') IS DISTINCT FROM periodo THEN 'month'
        WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance < 0 THEN 'distance'
        WHEN fare_amount IS NULL OR isnan(fare_amount) OR fare_amount < 0 THEN 'fare'
        WHEN NOT isnan(passenger_count) AND (passenger_count < 0 OR passenger_count >= 2147483648)
            THEN 'passengers'
        WHEN (tpep_dropoff_datetime > tpep_pickup_datetime) IS NOT TRUE THEN 'times'
        WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'zone'
        WHEN vendorid IS NULL THEN 'vendor'
    END AS motivo
    FROM raw_trips
),
valid_trips AS (
    SELECT *, md5(concat_ws('|', vendorid, {_format_timestamp("tpep_pickup_datetime", " ")},
                            pulocationid, dolocationid, fare_amount)) AS trip_key
    FROM checked_trips WHERE motivo IS NULL
),
silver_trips AS (
    SELECT periodo, trip_key, vendorid AS vendor_id,
           tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           coalesce(trunc({nan_to_null("passenger_count")}), 1)::INTEGER AS passenger_count,
           trip_distance, pulocationid AS pu_location_id, dolocationid AS do_location_id,
           payment_type, fare_amount,
           {nan_to_null("tip_amount")} AS tip_amount,
           {nan_to_null("total_amount")} AS total_amount,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS trip_duration_min,
           hour(pickup_datetime)::INTEGER AS pickup_hour,
           (isodow(pickup_datetime) - 1)::INTEGER AS pickup_dow
    FROM valid_trips
    QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY row_id) = 1
)"""

# Defines routed_messages (with motivo) and message_events, an input for build_clean_events_sql.
MESSAGE_EVENTS_SQL = rf"""
routed_messages AS (
    SELECT *, CASE
        WHEN NOT {is_valid_json("body")} THEN 'invalid_json'
        WHEN json_type(body) NOT IN ('OBJECT', 'ARRAY') THEN 'unsupported_type'
    END AS motivo
    FROM raw_messages
),
message_events AS (
    SELECT message_id, received_at, node.value AS payload,
           row_number() OVER (PARTITION BY message_id ORDER BY node.id)::INTEGER AS event_no,
           row_number() OVER (ORDER BY received_at, message_id, node.id) AS position,
           {_format_timestamp("received_at::TIMESTAMP", "T")} || '+00:00' AS received_text
    FROM routed_messages, json_tree(if(motivo IS NULL, body, '[]')) AS node
    WHERE node.type = 'OBJECT' AND regexp_full_match(node.fullkey, '\$(\[\d+\])*')
)"""

# Defines lines (non-blank only) and line_events, an input for build_clean_events_sql.
LINE_EVENTS_SQL = f"""
lines AS (
    SELECT *, row_number() OVER (ORDER BY file_path, line_id) AS position
    FROM bronze_lines WHERE {NOT_BLANK}
),
line_parts AS (
    SELECT line_id, file_path, position,
           arg_max(part.value, part.id) FILTER (part.key = 'event_id') AS id_value,
           arg_max(part.value, part.id) FILTER (part.key = 'received_at') ->> '$' AS received_text,
           arg_max(part.value, part.id) FILTER (part.key = 'payload') AS payload
    FROM lines, json_each(if({is_valid_json("line_text")}, line_text, '[]')) AS part
    GROUP BY ALL
),
line_events AS (
    SELECT *, id_value ->> '$' AS event_id, {_parse_timestamp("received_text")} AS received_at
    FROM line_parts
    WHERE json_type(id_value) = 'VARCHAR' AND json_type(payload) = 'OBJECT'
      AND received_at IS NOT NULL
)"""


def build_clean_events_sql(events: str, extra_price_fields: str = "") -> str:
    """Build the ``checked_<events>`` CTE, adding price columns, ``motivo`` and ``event_key``."""
    return f"""
    {events}_fields AS (
        SELECT position, map(list(key), list(value)) AS fields
        FROM (
            SELECT position, field.key, arg_max(field.value, field.id) AS value
            FROM {events}, json_each(payload) AS field GROUP BY ALL
        )
        GROUP BY position
    ),
    {events}_choices AS (
        SELECT *,
               {_find_first_field(_ID_FIELDS, _EMPTY_VALUES)} AS id_field,
               {_find_first_field(f"{_PRICE_FIELDS} {extra_price_fields}", _EMPTY_VALUES)} AS price_field,
               {_find_first_field("producto component_name nombre name", _FALSY_VALUES)} AS name_field,
               {_find_first_field("fecreg timestamp event_timestamp fecha date", _FALSY_VALUES)} AS time_field,
               coalesce({_find_first_field("forma_pago", _FALSY_VALUES)}, 'payment_method') AS payment_field,
               coalesce({_find_first_field("cliente", _FALSY_VALUES)}, 'customer') AS customer_field
        FROM {events} LEFT JOIN {events}_fields USING (position)
    ),
    {events}_values AS (
        SELECT *,
               fields[id_field] ->> '$' AS component_id,
               fields[coalesce(name_field, id_field)] ->> '$' AS component_name,
               {_parse_number("fields[price_field]", _DECIMAL)} AS raw_price,
               coalesce(fields['currency'], fields['moneda'], '"CLP"') ->> '$' AS currency,
               trunc({_parse_number("fields['cantidad']", _DIGITS)}) AS units,
               {_parse_number("fields['monto']", _DECIMAL)} AS raw_amount,
               fields[payment_field] ->> '$' AS forma_pago,
               fields[customer_field] ->> '$' AS cliente,
               coalesce(fields[time_field] ->> '$', received_text) AS time_text,
               {_parse_timestamp("time_text")} AS event_timestamp
        FROM {events}_choices
    ),
    checked_{events} AS (
        SELECT *,
               {nan_to_null("raw_price")} AS price,
               {nan_to_null("raw_amount")} AS monto,
               try_cast(units AS INTEGER) AS cantidad,
               CASE
                   WHEN id_field IS NULL OR price_field IS NULL THEN 'missing_field'
                   WHEN raw_price IS NULL THEN 'bad_price'
                   WHEN raw_price < 0 THEN 'negative_price'
                   WHEN event_timestamp IS NULL THEN 'bad_time'
                   WHEN length(component_id) > 60 OR length(component_name) > 200
                     OR length(cliente) > 200 OR length(currency) > 10 OR length(forma_pago) > 50
                     OR units NOT BETWEEN -2147483648 AND 2147483647 THEN 'too_large'
               END AS motivo,
               if(motivo IS NULL, md5(concat_ws('|', component_id, time_text,
                  if(isnan(raw_price), 'nan', raw_price::VARCHAR))), NULL) AS event_key
        FROM {events}_values
    )"""


def build_new_events_sql(events: str, order_by: str = "position") -> str:
    """Build a query for the first valid event per key, excluding keys already in Gold."""
    return f"""
        SELECT * FROM {events} ANTI JOIN component_prices USING (event_key)
        WHERE motivo IS NULL
        QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY {order_by}) = 1"""


CLEAN_MESSAGES_SQL = f"{MESSAGE_EVENTS_SQL}, {build_clean_events_sql('message_events')}"
CLEAN_LINES_SQL = f"{LINE_EVENTS_SQL}, {build_clean_events_sql('line_events')}"
