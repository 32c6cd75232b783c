"""Text formats shown on the dashboard and sent to receivers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 in UTC with six fraction digits, as alerts carry event times.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS, "timeZone": "UTC"}


def percent_text(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a percentage with one decimal, rounded half up.

    Computed in exact integer arithmetic (tenths of a percent), so ties such as
    6.25% round the same way on every engine. Exactly ``0%`` when the numerator
    is 0; null when the denominator is 0 or null.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    tenths = F.call_function("div", F.lit(2000) * n + d, F.lit(2) * d)
    text = F.concat(
        (tenths / 10).cast("long").cast("string"),
        F.lit("."),
        (tenths % 10).cast("string"),
        F.lit("%"),
    )
    return F.when(n == 0, F.lit("0%")).when(d.isNull() | (d == 0), F.lit(None)).otherwise(text)


def money_text(amount: Column, grouped: bool = True) -> Column:
    """``$`` and the amount, ``-`` before ``$`` when negative.

    Totals use comma thousands separators (``$1,234,567``); single amounts do
    not (``$1234``).
    """
    magnitude = F.abs(amount)
    digits = F.format_number(magnitude, 0) if grouped else magnitude.cast("string")
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(amount.isNotNull(), F.concat(sign, F.lit("$"), digits))


def utc_iso_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSSZ`` in UTC, whatever the session zone."""
    return F.regexp_extract(
        F.to_json(F.struct(ts.alias("t")), _JSON_OPTIONS), r'^\{"t":"(.*)"\}$', 1
    )


def transaction_json(user: Column, amount: Column, source: Column) -> Column:
    """Compact ``{"user":..,"amount":..,"source":..}``; nulls are written, non-ASCII kept as UTF-8."""
    return F.to_json(
        F.struct(user.alias("user"), amount.alias("amount"), source.alias("source")), _JSON_OPTIONS
    )


def alert_json(txn_id: Column, event_time: Column, user: Column, amount: Column, type_: Column) -> Column:
    """Compact alert object with fields in the order the receiver expects."""
    return F.to_json(
        F.struct(
            txn_id.alias("txn_id"),
            event_time.alias("event_time"),
            user.alias("user"),
            amount.alias("amount"),
            type_.alias("type"),
        ),
        _JSON_OPTIONS,
    )
