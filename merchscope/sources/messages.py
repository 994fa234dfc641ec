"""Decoding raw topic messages (one JSON object per message) into typed rows.

A message log has columns topic, kafka_partition, kafka_offset, value and
log_time.  Each known topic carries one record type whose declared fields
must all be present and well typed.  Decoding parses ``value`` once into a
VARIANT with ``try_parse_json`` and reads each member's JSON type with
``schema_of_variant``, so a quoted number, a fractional id or a string where
a number belongs are told apart from real values -- all inside the JVM.

Validity, first failing rule wins:

- ``not_json``: value, trimmed, is null, empty or not a complete JSON object
  (a member that is repeated counts with its last value)
- ``missing_field``: a declared field is absent or JSON null
- ``bad_type``: a string field is not a JSON string, money is not a JSON
  number (or does not fit its decimal type), an id is not a 64-bit JSON
  integer, or a count/code is not a 32-bit JSON integer
- ``bad_timestamp``: the timestamp is not one of the accepted forms

Accepted timestamps: a JSON string ``yyyy-MM-ddTHH:mm[:ss[.f{1,9}]]`` then
``Z`` or ``+HH:MM``/``-HH:MM``, optionally followed by ``[Region]`` (ignored;
the offset decides); fractions below a microsecond are truncated.  A JSON
integer is epoch seconds.  Everything else (quoted numbers, no offset, a
date alone, fractional numbers, null) is rejected.

Money is rounded half away from zero to the scale of its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchscope.functions.time import format_instant

# Declared fields of each input topic, with their field kinds.
INPUT_TOPICS: dict[str, list[tuple[str, str]]] = {
    "buyOffer": [("offer_id", "id"), ("merchant_id", "string"), ("amount", "int"), ("price", "money"),
                 ("http_code", "int"), ("timestamp", "timestamp")],
    "producer": [("billing_amount", "money"), ("product_id", "id"), ("name", "string"),
                 ("unit_price", "money"), ("quantity", "int"), ("merchant_id", "string"),
                 ("timestamp", "timestamp")],
    "holding_cost_rate": [("merchant_id", "string"), ("rate", "money"), ("timestamp", "timestamp")],
    "holding_cost": [("merchant_id", "string"), ("cost", "cost"), ("timestamp", "timestamp")],
}

# Published metric records, keyed by record type.
METRIC_RECORDS: dict[str, list[tuple[str, str]]] = {
    "profit": [("merchant_id", "string"), ("profit", "profit"), ("timestamp", "timestamp")],
    "revenue": [("merchant_id", "string"), ("revenue", "revenue"), ("timestamp", "timestamp")],
    "inventory_level": [("merchant_id", "string"), ("level", "long"), ("timestamp", "timestamp")],
    "marketshare": [("merchant_id", "string"), ("marketshare", "double"), ("timestamp", "timestamp")],
    "holding_cost": [("merchant_id", "string"), ("cost", "cost"), ("timestamp", "timestamp")],
}

# Output topic of every published metric and its record type.
METRIC_TOPICS: dict[str, str] = {
    "inventory_level": "inventory_level",
    "holding_cost": "holding_cost",
    "profitPerMinute": "profit",
    "profitPerHour": "profit",
    "revenuePerMinute": "revenue",
    "revenuePerHour": "revenue",
    "cumulativeRevenue": "revenue",
    "profit": "profit",
    "cumulativeAmountBasedMarketshare": "marketshare",
    "cumulativeAmountBasedMarketshareHourly": "marketshare",
    "cumulativeAmountBasedMarketshareDaily": "marketshare",
    "cumulativeRevenueBasedMarketshare": "marketshare",
    "cumulativeRevenueBasedMarketshareHourly": "marketshare",
    "cumulativeRevenueBasedMarketshareDaily": "marketshare",
}

_SQL_TYPES = {
    "id": "bigint", "int": "int", "long": "bigint", "string": "string", "double": "double",
    "money": "decimal(18,6)", "cost": "decimal(28,12)", "revenue": "decimal(38,6)",
    "profit": "decimal(38,12)", "timestamp": "timestamp",
}

_INT32 = (-(2 ** 31), 2 ** 31 - 1)
_TS_PATTERN = (r"^(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
               r"(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$")
# Seconds from 0001-01-01 to 9999-12-31: the range a timestamp can hold.
_EPOCH_SECONDS_RANGE = (-62135596800, 253402300799)


def parse_value(value: Column) -> Column:
    """The message value as a VARIANT, or null if it is not one JSON value.  Surrounding white space is trimmed.

    The parser ignores what follows a value.  So the text is put into an array,
    with its own hash as the last element: more text after the value breaks the
    array or moves the hash, and no text can hold its own hash.
    """
    text = F.btrim(value, F.lit(" \t\n\x0b\f\r"))
    mark = F.xxhash64(value)
    enclosed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(enclosed, "$[1]", "bigint") == mark, F.try_variant_get(enclosed, "$[0]", "variant"))


def _member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _json_type(m: Column) -> Column:
    return F.schema_of_variant(m)


_TS_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX"


def event_time(member: Column, json_type: Column | None = None) -> Column:
    """Timestamp of a JSON member under the accepted forms; null otherwise.

    A string is checked against the accepted shape once and parsed once
    (the region suffix removed, sub-microsecond digits truncated); an
    integer is epoch seconds.
    """
    t = _json_type(member) if json_type is None else json_type
    s = F.try_variant_get(member, "$", "string")
    from_string = F.when(s.rlike(_TS_PATTERN), F.try_to_timestamp(F.regexp_replace(s, r"\[[^\]]+\]$", ""),
                                                                   F.lit(_TS_FORMAT)))
    epoch = F.try_variant_get(member, "$", "bigint")
    from_epoch = F.when(epoch.between(*_EPOCH_SECONDS_RANGE), F.timestamp_seconds(epoch))
    return F.when(t == "STRING", from_string).when(t == "BIGINT", from_epoch)


def _kinds(topics: dict[str, list[tuple[str, str]]]) -> dict[str, str]:
    kinds: dict[str, str] = {}
    for fields in topics.values():
        for name, kind in fields:
            if kinds.setdefault(name, kind) != kind:
                raise ValueError(f"field {name} has two kinds")
    return kinds


def _with_fields(rows: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Parse ``value`` once and add, per declared field, its member, JSON type and typed value.

    Each step is its own projection so every member is extracted, typed and
    (for timestamps) parsed once per row, and the generated code stays small.
    """
    d = rows.withColumn("_v", parse_value(F.col("value")))
    d = d.select("*", F.coalesce(_json_type(F.col("_v")).startswith("OBJECT"), F.lit(False)).alias("_obj"),
                 *[_member(F.col("_v"), n).alias(f"_m_{n}") for n in kinds])
    d = d.select("*", *[_json_type(F.col(f"_m_{n}")).alias(f"_t_{n}") for n in kinds])
    typed = []
    for n, kind in kinds.items():
        m, t = F.col(f"_m_{n}"), F.col(f"_t_{n}")
        if kind == "timestamp":
            x = event_time(m, t)
        elif kind == "string":
            x = F.when(t == "STRING", F.try_variant_get(m, "$", "string"))
        elif kind == "int":
            x = F.try_variant_get(m, "$", "bigint")
        else:
            x = F.try_variant_get(m, "$", _SQL_TYPES[kind])
        typed.append(x.alias(f"_x_{n}"))
    return d.select("*", *typed)


def _well_typed(name: str, kind: str) -> Column:
    t, x = F.col(f"_t_{name}"), F.col(f"_x_{name}")
    if kind == "string":
        return t == "STRING"
    if kind in ("money", "cost", "revenue", "profit", "double"):
        return ((t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")) & x.isNotNull()
    if kind in ("id", "long"):
        return t == "BIGINT"
    if kind == "int":
        return (t == "BIGINT") & x.between(*_INT32)
    if kind == "timestamp":
        return F.lit(True)
    raise ValueError(kind)


def _reason(fields: list[tuple[str, str]]) -> Column:
    """Why a message (after :func:`_with_fields`) is not a valid record with ``fields``; null if valid."""
    present, typed, ts_ok = F.lit(True), F.lit(True), F.lit(True)
    for name, kind in fields:
        m = F.col(f"_m_{name}")
        present = present & m.isNotNull() & ~F.is_variant_null(m)
        typed = typed & _well_typed(name, kind)
        if kind == "timestamp":
            ts_ok = ts_ok & F.col(f"_x_{name}").isNotNull()
    return (F.when(~F.col("_obj"), F.lit("not_json"))
            .when(~present, F.lit("missing_field"))
            .when(~typed, F.lit("bad_type"))
            .when(~ts_ok, F.lit("bad_timestamp")))


def _value(name: str, kind: str) -> Column:
    x = F.col(f"_x_{name}")
    return (x.cast("int") if kind == "int" else x).alias(name)


def classify(messages: DataFrame, topics: dict[str, list[tuple[str, str]]] = INPUT_TOPICS) -> DataFrame:
    """Messages of the given topics with every declared field typed (``_x_<field>``) and ``reason``."""
    kinds = _kinds(topics)
    d = _with_fields(messages.where(F.col("topic").isin(list(topics))), kinds)
    reason = None
    for topic, fields in topics.items():
        r = _reason(fields)
        reason = F.when(F.col("topic") == topic, r) if reason is None else reason.when(F.col("topic") == topic, r)
    return d.withColumn("reason", reason)


def typed_columns(topics: dict[str, list[tuple[str, str]]] = INPUT_TOPICS) -> list[Column]:
    """The typed value of every declared field of ``topics`` from a :func:`classify` result."""
    return [_value(name, kind) for name, kind in _kinds(topics).items()]


def _rows_where(condition: Column, *columns: Column) -> Column:
    """Generator emitting ``columns`` once for rows meeting ``condition`` and nothing otherwise.

    Used instead of a filter on the validity reason: the optimizer pushes a
    filter below the projections that compute the reason once per field and
    re-inlines the whole expression there; a generator keeps it computed once.
    """
    return F.inline(F.when(condition, F.array(F.struct(*columns))))


def quarantine(messages: DataFrame, topics: dict[str, list[tuple[str, str]]] = INPUT_TOPICS) -> DataFrame:
    """Every message of the known topics that cannot be decoded, with the reason."""
    c = classify(messages, topics)
    return c.select(_rows_where(F.col("reason").isNotNull(), F.col("topic"), F.col("kafka_partition"),
                                F.col("kafka_offset"), F.col("value"), F.col("reason")))


def decode_topic(messages: DataFrame, topic: str, fields: list[tuple[str, str]] | None = None) -> DataFrame:
    """Valid messages of one topic as typed rows, plus kafka_partition and kafka_offset."""
    fields = fields or INPUT_TOPICS[topic]
    d = _with_fields(messages.where(F.col("topic") == topic), dict(fields))
    return d.select(_rows_where(_reason(fields).isNull(), *[_value(name, kind) for name, kind in fields],
                                F.col("kafka_partition"), F.col("kafka_offset")))


def ingest_sales(messages: DataFrame) -> DataFrame:
    return decode_topic(messages, "buyOffer")


def ingest_orders(messages: DataFrame) -> DataFrame:
    return decode_topic(messages, "producer")


def ingest_rates(messages: DataFrame) -> DataFrame:
    return decode_topic(messages, "holding_cost_rate")


def ingest_holding_costs(messages: DataFrame) -> DataFrame:
    return decode_topic(messages, "holding_cost")


def ingest_metrics(messages: DataFrame, topics: dict[str, str] = METRIC_TOPICS) -> DataFrame:
    """Decode published metric messages of all topics in one pass over the log.

    Each row is tagged with its topic; fields that its record lacks are null.
    """
    fields = {topic: METRIC_RECORDS[record] for topic, record in topics.items()}
    declared = [_value(name, kind) for name, kind in _kinds(fields).items()]
    own = [F.when(F.col("topic").isin([t for t, f in fields.items() if name in dict(f)]), column).alias(name)
           for name, column in zip(_kinds(fields), declared)]
    return classify(messages, fields).select(_rows_where(
        F.col("reason").isNull(), F.col("topic"), *own, F.col("kafka_partition"), F.col("kafka_offset")))


def arrival() -> list[Column]:
    """``seq`` and ``ingested_at`` of a message, from its place in the log.

    A replayed message keeps its place and so its ``seq``.
    """
    return [F.struct("log_time", "kafka_partition", "kafka_offset").alias("seq"), F.col("log_time").alias("ingested_at")]


def staged(messages: DataFrame) -> DataFrame:
    """Every message of the four input topics with its reason, its arrival and every declared field typed.

    The messages are parsed once; typed tables and the quarantine are projections of the stored result.
    """
    return classify(messages).select("topic", "kafka_partition", "kafka_offset", "value", "reason", *arrival(),
                                     *typed_columns())


def parse_event_times(messages: DataFrame) -> DataFrame:
    """Event time of every message that is a JSON object with a ``timestamp`` member (null if unreadable)."""
    rows = messages.select("topic", "kafka_partition", "kafka_offset", parse_value(F.col("value")).alias("_v"))
    rows = rows.select("topic", "kafka_partition", "kafka_offset", _member(F.col("_v"), "timestamp").alias("_ts"))
    return rows.where(F.col("_ts").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", event_time(F.col("_ts")).alias("event_time"))


def _json_number(c: Column) -> Column:
    """A decimal as a plain JSON number (no exponent), e.g. ``-0.000000012345``."""
    return c.cast("string")


def to_message(df: DataFrame, record: list[tuple[str, str]]) -> Column:
    """One JSON object per row with the record's fields.

    Strings are JSON-escaped, money is written as a plain decimal number and
    timestamps as UTC instants with 0, 3 or 6 fraction digits, the fewest
    that are exact, so decoding the message gives the row back exactly.
    """
    parts = []
    for name, kind in record:
        if kind == "string":
            text = F.regexp_replace(F.to_json(F.array(F.col(name))), r"^\[|\]$", "")
        elif kind == "timestamp":
            text = F.concat(F.lit('"'), format_instant(name), F.lit('"'))
        elif kind in ("money", "cost", "revenue", "profit"):
            text = _json_number(F.col(name))
        else:
            text = F.col(name).cast("string")
        parts.append(F.concat(F.lit(f'"{name}":'), F.coalesce(text, F.lit("null"))))
    body = parts[0]
    for p in parts[1:]:
        body = F.concat(body, F.lit(","), p)
    return F.concat(F.lit("{"), body, F.lit("}"))


def export_holding_costs(costs: DataFrame) -> DataFrame:
    """Holding-cost rows with their JSON message in ``value``, as the profit jobs read them back."""
    return costs.select("merchant_id", "cost", "timestamp",
                        to_message(costs, METRIC_RECORDS["holding_cost"]).alias("value"))


def message_of(df: DataFrame, topic: str) -> Column:
    """The JSON message of each row of a published output, by the record its topic carries."""
    return to_message(df, METRIC_RECORDS[METRIC_TOPICS.get(topic, "marketshare")])


def read_messages(values: DataFrame, topic: str) -> DataFrame:
    """Rows of a published output from its messages (column ``value``), as :func:`message_of` wrote them."""
    record = METRIC_RECORDS[METRIC_TOPICS.get(topic, "marketshare")]
    schema = ", ".join(f"{name} {_SQL_TYPES[kind]}" for name, kind in record)
    return values.select(F.from_json("value", schema).alias("_r")).select("_r.*")
