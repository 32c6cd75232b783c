"""Topic records to transactions: decode, judge and profile every message.

A topic record is named by ``(topic, partition, offset)``. The same record can
be delivered twice (an exact copy); a producer retry is a new record at a new
offset and stays a separate transaction. All work here is per record and runs
inside one projection; the only shuffle is the de-duplication on the record
key, which is spread evenly because the key is nearly unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions import payload as P
from txnwatch.operators.deliveries import first_deliveries
from txnwatch.schemas import FRAUD_THRESHOLD, require_columns

RECORD_KEY = ["topic", "partition", "offset"]

# Reasons a record cannot be judged.
UNPARSEABLE = "unparseable"
NOT_OBJECT = "not_object"
BAD_AMOUNT = "bad_amount"


def txn_id(topic: Column, partition: Column, offset: Column) -> Column:
    """``topic:partition:offset`` with the offset zero-padded to 12 digits.

    Built with ``concat`` and ``lpad`` rather than ``format_string``, which
    runs Java string formatting per row; offsets longer than 12 digits are kept
    whole instead of being cut by ``lpad``.
    """
    digits = offset.cast("string")
    padded = F.when(F.length(digits) >= 12, digits).otherwise(F.lpad(digits, 12, "0"))
    return F.concat(topic, F.lit(":"), partition.cast("string"), F.lit(":"), padded)


def distinct_records(records: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """One row per ``(topic, partition, offset)``; exact copies collapse to one.

    A record delivered twice is an exact copy. In batch, ``distinct`` over the
    key, time and payload is therefore the same as keeping one row per key,
    and it runs as a hash aggregate; a key-only ``dropDuplicates`` would keep
    ``first`` of the payload, which Spark can only do by sorting. The jobs
    de-duplicate raw records before decoding them, so copies are never parsed
    and only the decoded fields a job uses are ever computed.

    On a stream, the state store remembers for ever which offsets were read, as
    bitmaps (see ``first_deliveries``). With ``redelivery_window`` (such as
    ``"1 day"``), it holds record keys instead, and a key is forgotten once that
    much processing time has passed: the watermark runs on the time each
    micro-batch read the record, so no record is ever dropped as late, and
    state stays bounded by the records of one window. A copy that arrives later
    than the window after its original passes through. A stream's checkpoint
    can't be resumed with the other kind of state.
    """
    if not records.isStreaming:
        return records.distinct()
    if redelivery_window is None:
        return first_deliveries(records)
    return (
        records.withColumn("_read_at", F.current_timestamp())
        .withWatermark("_read_at", redelivery_window)
        .dropDuplicatesWithinWatermark(RECORD_KEY)
        .drop("_read_at")
    )


def unique_records(raw: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """The key, time and payload of each distinct record."""
    require_columns(raw, RECORD_KEY + ["timestamp", "value"], "topic records")
    return distinct_records(raw.select(*RECORD_KEY, "timestamp", "value"), redelivery_window)


def _parsed(records: DataFrame) -> DataFrame:
    """Attach the payload text, strict JSON document and message fields.

    Each later expression refers to this chain once and binds what it uses
    several times (see ``payload.bind``), so even a filter that the optimizer
    copies below the de-duplication parses each payload only once.
    """
    P.accept_repeated_keys(records.sparkSession)
    return (
        records.withColumn("_text", P.payload_text(F.col("value")))
        .withColumn("_doc", P.strict_json(F.col("_text")))
        .withColumn("_fields", P.message_fields(F.col("_doc")))
    )


def _typed(field: Column, body) -> Column:
    """``body(value, type_name)`` for a message field, evaluating the field once."""
    return P.bind(field, lambda f: P.bind(P.variant_type(f), lambda t: body(f, t)))


def _decoded_columns() -> list[Column]:
    non_empty = F.col("value").isNotNull() & (F.length(F.col("value")) > 0)

    def malformed(fields: Column) -> Column:
        unreadable_amount = _typed(
            fields["amount"],
            lambda a, t: a.isNotNull() & ~F.is_variant_null(a) & ~P.is_integer_type(t),
        )
        return (non_empty & fields.isNull()) | (fields.isNotNull() & unreadable_amount)

    fields = F.col("_fields")
    return [
        P.string_or_number_text(fields["user"], text=F.col("_text"), name="user").alias("user"),
        P.integer_value(fields["amount"]).alias("amount"),
        P.string_or_number_text(fields["source"], text=F.col("_text"), name="source").alias("source"),
        P.bind(fields, malformed).alias("malformed"),
    ]


def decode_records(records: DataFrame) -> DataFrame:
    """Per-record decoding with the record key and time; no de-duplication."""
    return _parsed(records).select(*[F.col(c) for c in RECORD_KEY], F.col("timestamp"), *_decoded_columns())


def finish_decoded(decoded: DataFrame) -> DataFrame:
    """Canonical columns of decoded records: ``txn_id, event_time, user, amount, source, malformed``."""
    return decoded.select(
        txn_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("txn_id"),
        F.col("timestamp").alias("event_time"),
        "user",
        "amount",
        "source",
        "malformed",
    )


def decode_messages(raw: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Typed transactions from topic records, one per distinct record.

    Unreadable records stay as rows with null ``user``, ``amount`` and
    ``source``; ``malformed`` marks a non-empty payload that is not a JSON
    object, or whose amount is present but is not a 64-bit JSON integer.
    """
    return finish_decoded(decode_records(unique_records(raw, redelivery_window)))


def decode_legacy_messages(raw: DataFrame, topic: str = "card-payments-legacy") -> DataFrame:
    """Transactions from a topic whose messages name their fields ``User``, ``Amount`` and ``Source``.

    One row per distinct record, with the columns of ``decode_messages``. The amount
    is a JSON integer or a text of whole dollars such as ``"35.00"``; any other one
    gives null and marks the record malformed, as does a payload that isn't an object.
    """
    named = F.try_variant_get("_doc", "$", "struct<User variant, Amount variant, Source variant>")
    records = _parsed(unique_records(raw.where(F.col("topic") == topic))).withColumn("_fields", named)

    def whole_dollars(amount: Column, kind: Column) -> Column:
        text = F.when(kind == "STRING", F.variant_get(amount, "$", "string"))
        digits = F.regexp_extract(text, r"\A(-?[0-9]+)(?:\.0+)?\z", 1)
        return F.coalesce(P.integer_value(amount, kind), digits.try_cast("long"))

    fields, amount = F.col("_fields"), F.col("amount")
    present = F.col("_fields.Amount").isNotNull() & ~F.is_variant_null(F.col("_fields.Amount"))
    non_empty = F.col("value").isNotNull() & (F.length("value") > 0)
    return records.withColumn("amount", _typed(F.col("_fields.Amount"), whole_dollars)).select(
        txn_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("txn_id"),
        F.col("timestamp").alias("event_time"),
        P.string_or_number_text(fields["User"], text=F.col("_text"), name="User").alias("user"),
        "amount",
        P.string_or_number_text(fields["Source"], text=F.col("_text"), name="Source").alias("source"),
        F.coalesce((non_empty & fields.isNull()) | (present & amount.isNull()), F.lit(False)).alias("malformed"),
    )


def decoded_transactions(raw: DataFrame) -> DataFrame:
    """The five canonical transaction columns of ``decode_messages``."""
    return decode_messages(raw).select("txn_id", "event_time", "user", "amount", "source")


def _judgement(threshold) -> Column:
    """``struct(verdict, reason)`` from the strict JSON document, evaluated once per record."""

    def skipped(reason: str) -> Column:
        return F.struct(F.lit("SKIPPED").alias("verdict"), F.lit(reason).alias("reason"))

    def from_amount(a: Column, t: Column) -> Column:
        bad = P.json_kind(a, t).isin("string", "array", "object")
        over = P.exceeds(a, t, threshold)
        return F.struct(
            F.when(bad, F.lit("SKIPPED")).when(over, F.lit("FRAUD")).otherwise(F.lit("OK")).alias("verdict"),
            F.when(bad, F.lit(BAD_AMOUNT)).alias("reason"),
        )

    def from_fields(f: Column) -> Column:
        return F.when(f.isNull(), skipped(NOT_OBJECT)).otherwise(_typed(f["amount"], from_amount))

    def from_doc(d: Column) -> Column:
        return F.when(d.isNull(), skipped(UNPARSEABLE)).otherwise(P.bind(P.message_fields(d), from_fields))

    return P.bind(F.col("_doc"), from_doc)


def _printed(name: str) -> Column:
    """How a judged field prints in a verdict line.

    Strings print as their text, numbers as written in the message, booleans
    as ``True``/``False`` and a missing or null field as ``None``. Integers
    print the same from the parsed value; only fractions (``120.0``) go back to
    the message text for their written form, so the common case parses once.
    """
    def shown(field: Column, field_type: Column) -> Column:
        return (
            F.when(field.isNull() | (field_type == "VOID"), F.lit("None"))
            .when((field_type == "STRING") | P.is_integer_type(field_type), F.variant_get(field, "$", "string"))
            .when(field_type == "BOOLEAN", F.when(F.variant_get(field, "$", "boolean"), "True").otherwise("False"))
            .when(P.is_fraction_type(field_type), P.written_number(field, F.col("_text"), name))
            .otherwise(F.to_json(field))
        )

    return _typed(F.col("_fields")[name], shown)


def classify_messages(raw: DataFrame, threshold=FRAUD_THRESHOLD, with_line: bool = False,
                      with_payload: bool = False, redelivery_window: str | None = None) -> DataFrame:
    """``FRAUD``, ``OK`` or ``SKIPPED`` for each distinct record, from its untyped JSON.

    ``SKIPPED`` carries a reason: ``unparseable`` (null, empty, invalid UTF-8 or
    not strict JSON), ``not_object``, or ``bad_amount`` (a string, array or
    object amount). Any JSON number over the threshold is ``FRAUD``; a missing,
    null or boolean amount, or a number not above it, is ``OK``. Only the field
    named exactly ``amount`` matters.

    ``with_line`` adds the verdict log line; ``with_payload`` keeps the raw
    bytes and record time for quarantine.
    """
    parsed = _parsed(unique_records(raw, redelivery_window)).withColumn("_judged", _judgement(threshold))
    cols = [F.col(c) for c in RECORD_KEY] + [F.col("_judged.verdict").alias("verdict"),
                                             F.col("_judged.reason").alias("reason")]
    if with_line:
        judged = F.concat(
            F.lit("["), F.col("verdict"),
            F.lit("] User="), _printed("user"),
            F.lit(" Amount="), _printed("amount"),
            F.lit(" Source="), _printed("source"),
        )
        skipped = F.concat(
            F.lit("[SKIPPED] Invalid message: "),
            F.coalesce(F.make_valid_utf8(F.col("value").cast("string")), F.lit("")),
        )
        parsed = parsed.select("*", F.col("_judged.verdict").alias("verdict"), F.col("_judged.reason").alias("reason"))
        cols = [F.col(c) for c in RECORD_KEY] + [
            F.col("verdict"),
            F.col("reason"),
            F.when(F.col("verdict") == "SKIPPED", skipped).otherwise(judged).alias("line"),
        ]
    if with_payload:
        cols += [F.col("timestamp"), F.col("value")]
    judged = parsed.select(*cols)
    out = [txn_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("txn_id"), "verdict", "reason"]
    if with_line:
        out.append("line")
    if with_payload:
        out = RECORD_KEY + out + [F.col("timestamp").alias("event_time"), F.col("value").alias("payload")]
    return judged.select(*out)


def verdict_lines(raw: DataFrame, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """One verdict log line per distinct record, as the verdict consumer prints it."""
    return classify_messages(raw, threshold, with_line=True)


def quarantine_messages(raw: DataFrame, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """Records that cannot be judged, with the raw payload byte for byte and the reason."""
    judged = classify_messages(raw, threshold, with_payload=True)
    return judged.where(F.col("verdict") == "SKIPPED").select(
        "txn_id", "event_time", "payload", "reason"
    )


def message_field_kinds(raw: DataFrame) -> DataFrame:
    """Kind of JSON value in ``user``, ``amount`` and ``source`` for each distinct record.

    All three are ``unreadable`` when the record is unparseable or not an object.
    """
    parsed = _parsed(unique_records(raw))
    fields = F.col("_fields")

    def kind(name: str) -> Column:
        def of_value(value: Column, kind: Column) -> Column:
            # Beyond 18 digits, the type doesn't tell how the number was written.
            long_number = P.is_fraction_type(kind) & (F.abs(P.number_value(value, kind)) >= 1e18)
            digits = F.regexp_like(P.written_number(value, F.col("_text"), name), F.lit(r"\A-?[0-9]+\z"))
            as_written = F.when(digits, F.lit("integer")).otherwise(F.lit("fraction"))
            return F.when(long_number, as_written).otherwise(P.json_kind(value, kind))

        return F.when(fields.isNull(), F.lit("unreadable")).otherwise(_typed(fields[name], of_value))

    profiled = parsed.select(
        *[F.col(c) for c in RECORD_KEY],
        kind("user").alias("user_kind"),
        kind("amount").alias("amount_kind"),
        kind("source").alias("source_kind"),
    )
    return profiled.select(
        txn_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("txn_id"),
        "user_kind",
        "amount_kind",
        "source_kind",
    )


def verdict_summary(judged: DataFrame) -> DataFrame:
    """Record counts per verdict and skip reason, to watch data quality."""
    return judged.groupBy("verdict", "reason").agg(F.count(F.lit(1)).alias("messages"))


def invalid_message_report(skipped: DataFrame) -> DataFrame:
    """Per topic partition and reason: how many records were skipped and their offset range."""
    return skipped.groupBy("topic", "partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
