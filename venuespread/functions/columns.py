"""Scalar column expressions: symbols, times, prices, spreads and JSON access.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,8)"

# Text form of a quote time on the wire, always UTC: 2024-01-01T00:00:00+0000.
WIRE_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'+0000'"
WIRE_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+0000$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(symbol) -> Column:
    """Venue pair text to product form: BTC/USD becomes BTC-USD."""
    return F.translate(col(symbol), "/", "-")


def cut_to_second(ts) -> Column:
    return F.date_trunc("second", col(ts))


def wire_time(ts) -> Column:
    """A timestamp as UTC wire text, whatever the session time zone."""
    utc_wall = F.to_utc_timestamp(col(ts), F.current_timezone())
    return F.date_format(utc_wall, WIRE_TIME_PATTERN)


def parse_wire_time(text) -> Column:
    """Wire time text to a timestamp; null unless it has exactly the wire form."""
    t = col(text)
    return F.when(t.rlike(WIRE_TIME_REGEX),
                  F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")))


def to_price(value) -> Column:
    """Number or numeric text to decimal(18,8), rounded to 8 places; null otherwise."""
    return col(value).try_cast(PRICE_TYPE)


def parse_json(text) -> Column:
    """Text to a semi-structured value; null when the text is not exactly one JSON value.

    The parser stops after a first complete value.  An object whose only closing
    brace is its last character can have nothing behind it.  Any other text is put
    in a list before a zero: with anything behind its value, it no longer gives a
    list of two.
    """
    text = col(text)
    one_object = text.startswith("{") & (F.instr(text, F.lit("}")) == F.length(text))
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    alone = F.array_size(F.try_variant_get(pair, "$", "array<variant>")) == 2
    return F.when(one_object, F.try_parse_json(text)).when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def json_type(value, path: str | None = None) -> Column:
    """Type name of a parsed value (or of the value at a path): OBJECT<..>, STRING, VOID..."""
    v = col(value)
    if path is not None:
        v = F.variant_get(v, path, "variant")
    return F.schema_of_variant(v)


def json_head(text) -> Column:
    """First non-blank character of a JSON text: { for an object, [ for an array."""
    return F.regexp_extract(col(text), r"^[ \t\r\n]*(.)", 1)


def json_is_object(value) -> Column:
    """A parsed value is a JSON object."""
    return json_type(value).startswith("OBJECT")


def json_has(value, path: str) -> Column:
    """True when the key at path is present, whatever its value, JSON null included."""
    return F.try_variant_get(col(value), path, "variant").isNotNull()


def json_is_null(value, path: str) -> Column:
    """True when the key at path is present with a JSON null value."""
    return F.coalesce(F.is_variant_null(F.try_variant_get(col(value), path, "variant")), F.lit(False))


def json_text(value, path: str) -> Column:
    """Scalar at path as text: strings as they are, numbers as written; null if absent or JSON null."""
    return F.try_variant_get(col(value), path, "string")


def json_string(value, path: str) -> Column:
    """The value at path only when it is a JSON string; null for numbers, objects and the rest."""
    v = col(value)
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_price(value, path: str) -> Column:
    """Price at path as decimal(18,8): a JSON number or numeric string; null otherwise."""
    v = col(value)
    return F.when(json_type(v, path) != "BOOLEAN", to_price(json_text(v, path)))


def json_count(value, path: str) -> Column:
    """Integer at path, written as a number or as text; null when absent or not an integer."""
    v = col(value)
    return F.when(json_type(v, path) != "BOOLEAN", json_text(v, path).try_cast("int"))


def json_array(value, path: str = "$") -> Column:
    """Array at path as an array of semi-structured elements; null when not an array."""
    return F.try_variant_get(col(value), path, "array<variant>")


def json_levels(value, path: str) -> Column:
    """Book side at path as text levels [[price, size, ..], ..]; null when absent or not a list."""
    return F.try_variant_get(col(value), path, "array<array<string>>")


def first_level_price(levels) -> Column:
    """Price of level 0 by position (not the best price); null for an empty or absent side."""
    return to_price(F.get(F.get(col(levels), 0), 0))


def level_count(levels) -> Column:
    """Number of levels of a side; 0 when the side is empty or absent."""
    return F.coalesce(F.array_size(col(levels)), F.lit(0))


def signed_spread(bid, ask) -> Column:
    """ask - bid, exact on decimals; null when either side is null."""
    return col(ask) - col(bid)


def spread_pct(bid, ask) -> Column:
    """(bid / ask - 1) * 100 as a double; null when a side is null or ask is 0."""
    b = col(bid).cast("double")
    a = col(ask).cast("double")
    return F.when(a != 0, (F.try_divide(b, a) - 1.0) * 100.0)


def relative_pct(value, base) -> Column:
    """(value / base - 1) * 100; null when base is 0 (ANSI division would raise)."""
    return (F.try_divide(col(value), col(base)) - 1.0) * 100.0


def mid_price(bid, ask) -> Column:
    """(bid + ask) / 2 as a double; null unless both sides are present."""
    return (col(bid).cast("double") + col(ask).cast("double")) / 2.0


# The first and the last second that a timestamp can hold (years 1 to 9999).
EPOCH_SECONDS = (-62_135_596_800, 253_402_300_799)
ISO_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def iso_to_timestamp(text) -> Column:
    """Full ISO-8601 date and time to a timestamp; null for anything else, such as a time without a date."""
    return F.when(col(text).rlike(ISO_TIME_REGEX), col(text).try_cast("timestamp"))


def epoch_to_timestamp(value, unit: str = "s") -> Column:
    """Epoch text or number in seconds, milliseconds or microseconds to a timestamp.

    Null when not numeric or out of range, so odd values never raise.
    """
    scale = {"s": 1, "ms": 1_000, "us": 1_000_000}[unit]
    number = col(value).try_cast("double")
    in_range = number.between(*[F.lit(float(bound * scale)) for bound in EPOCH_SECONDS])
    micros = F.when(in_range, F.round(number * (1_000_000 // scale))).cast("long")
    return F.timestamp_micros(micros)


def level_price_or_null(price, levels) -> Column:
    """A stored price whose level count is 0 is a fill, not a price: read it as null."""
    return F.when(F.coalesce(col(levels), F.lit(1)) != 0, col(price))


def fence(df):
    """Keep later filters above this point of the plan.

    The optimizer pushes a filter on derived columns down through projections by
    inlining their expressions; for columns read from a parsed payload that
    would parse the payload again for every reference in the condition.  Rows
    passed through a one-element ``inline`` come out of a generator, which
    filters on its output cannot cross, so the payload is parsed once per row.
    """
    from pyspark.sql import functions as F

    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


# okcoin channel names: prefix, symbol (such as btc_usd), then the feed kind.
OKCOIN_CHANNEL_PREFIX = "ok_sub_spotusd_"
OKCOIN_CHANNEL_KINDS = {"book": "_depth", "trades": "_trades"}


def channel_name(symbol, kind: str = "book") -> Column:
    """The okcoin channel a symbol is subscribed on: depth for books, trades for trades."""
    return F.concat(F.lit(OKCOIN_CHANNEL_PREFIX), col(symbol), F.lit(OKCOIN_CHANNEL_KINDS[kind]))
