"""Column expressions: payload decoding and text formats."""

from txnwatch.functions.formats import (
    alert_json,
    money_text,
    percent_text,
    transaction_json,
    utc_iso_text,
)
from txnwatch.functions.payload import (
    amount_or_zero,
    json_kind,
    message_fields,
    payload_text,
    strict_json,
)

__all__ = [
    "alert_json",
    "amount_or_zero",
    "json_kind",
    "message_fields",
    "money_text",
    "payload_text",
    "percent_text",
    "strict_json",
    "transaction_json",
    "utc_iso_text",
]
