"""Verdict lines of every record in the odd tables against a plain-Python judge."""

import json

import pyarrow.parquet as pq

from txnwatch.operators.records import verdict_lines
from txnwatch.sources.topic import read_topic


def _reject_constant(name):
    raise ValueError(name)


def python_judge(value):
    """The verdict rules restated with the json module."""
    if value is None or len(value) == 0:
        return "SKIPPED", "unparseable", "[SKIPPED] Invalid message: " + (value or b"").decode()
    try:
        text = value.decode("utf-8")
        if text.startswith("﻿"):
            raise ValueError("byte-order mark")
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "SKIPPED", "unparseable", "[SKIPPED] Invalid message: " + value.decode("utf-8", "replace")
    if not isinstance(doc, dict):
        return "SKIPPED", "not_object", "[SKIPPED] Invalid message: " + text
    amount = doc.get("amount")
    if isinstance(amount, (str, list, dict)):
        return "SKIPPED", "bad_amount", "[SKIPPED] Invalid message: " + text
    number = amount if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None
    verdict = "FRAUD" if number is not None and number > 500 else "OK"

    def shown(v):
        return "None" if v is None else str(v)

    return verdict, None, f"[{verdict}] User={shown(doc.get('user'))} Amount={shown(amount)} Source={shown(doc.get('source'))}"


def test_lines_match_python(spark, odd):
    path = f"{odd}/payment_messages.parquet"
    table = pq.read_table(path, columns=["topic", "partition", "offset", "value"]).to_pylist()
    expected = {}
    for rec in table:
        key = f"{rec['topic']}:{rec['partition']}:{rec['offset']:012d}"
        expected[key] = python_judge(rec["value"])
    got = {r.txn_id: (r.verdict, r.reason, r.line) for r in verdict_lines(read_topic(spark, path)).collect()}
    assert len(got) == len(expected)
    wrong = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not wrong, wrong[:5]
