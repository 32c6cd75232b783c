"""Decoding and judging single payloads, including malformed ones."""

import pytest

from tests.helpers import T0, topic_frame
from txnwatch.operators.posts import alert_totals, parse_posts
from txnwatch.operators.records import classify_messages, decode_messages, message_field_kinds, verdict_lines
from txnwatch.operators.rules import flag_fraud
from txnwatch.schemas import ALERT_POST

# Payloads with the expected decoded amount, malformed mark, verdict and skip reason.
CASES = [
    ('{"user":"a","amount":500,"source":"web"}', 500, False, "OK", None),
    ('{"user":"a","amount":501,"source":"web"}', 501, False, "FRAUD", None),
    ('{"user":"a","amount":-5,"source":"web"}', -5, False, "OK", None),
    ('{"user":"a","amount":null,"source":"web"}', None, False, "OK", None),
    ('{"user":"a","source":"web"}', None, False, "OK", None),
    ('{"user":"a","amount":750.5,"source":"web"}', None, True, "FRAUD", None),
    ('{"user":"a","amount":750.0,"source":"web"}', None, True, "FRAUD", None),
    ('{"user":"a","amount":"750","source":"web"}', None, True, "SKIPPED", "bad_amount"),
    ('{"user":"a","amount":true,"source":"web"}', None, True, "OK", None),
    ('{"user":"a","amount":3000000000,"source":"web"}', 3000000000, False, "FRAUD", None),
    ('{"user":"a","amount":[1],"source":"web"}', None, True, "SKIPPED", "bad_amount"),
    ('{"amount":900,"source":"web"}', 900, False, "FRAUD", None),
    ('{"user":7,"amount":900,"source":"web"}', 900, False, "FRAUD", None),
    ('{"user":"a","amount":900,"source":"web","x":1}', 900, False, "FRAUD", None),
    ('{"User":"a","Amount":900}', None, False, "OK", None),
    ("{}", None, False, "OK", None),
    ("[1,2]", None, True, "SKIPPED", "not_object"),
    ('[{"user":"a","amount":900,"source":"web"}]', None, True, "SKIPPED", "not_object"),
    ("42", None, True, "SKIPPED", "not_object"),
    ("null", None, True, "SKIPPED", "not_object"),
    ("not json", None, True, "SKIPPED", "unparseable"),
    ('{"user":"a","amount":9', None, True, "SKIPPED", "unparseable"),
    (b"", None, False, "SKIPPED", "unparseable"),
    (None, None, False, "SKIPPED", "unparseable"),
    (b"\xff\xfe", None, True, "SKIPPED", "unparseable"),
    ('﻿{"amount":1}', None, True, "SKIPPED", "unparseable"),
    ("{'user':'a','amount':1}", None, True, "SKIPPED", "unparseable"),
    ('{"amount":1} trailing', None, True, "SKIPPED", "unparseable"),
    ('{"amount":1}\n{"amount":2}', None, True, "SKIPPED", "unparseable"),
    ('  {"amount":1}  ', 1, False, "OK", None),
    ('{"amount":99999999999999999999}', None, True, "FRAUD", None),
]


@pytest.fixture(scope="module")
def judged(spark):
    raw = topic_frame(spark, [c[0] for c in CASES])
    decoded = {r.txn_id: r for r in flag_fraud(decode_messages(raw)).collect()}
    verdicts = {r.txn_id: r for r in classify_messages(raw).collect()}
    return decoded, verdicts


@pytest.mark.parametrize("i", range(len(CASES)))
def test_payload(judged, i):
    decoded, verdicts = judged
    payload, amount, malformed, verdict, reason = CASES[i]
    key = f"card-payments:0:{i:012d}"
    row = decoded[key]
    assert row.amount == amount, payload
    assert row.malformed == malformed, payload
    assert row.is_fraud == (None if amount is None else amount > 500)
    assert (verdicts[key].verdict, verdicts[key].reason) == (verdict, reason), payload


def test_fields_survive_a_lost_amount(spark):
    raw = topic_frame(spark, ['{"user":"a","amount":750.5,"source":"web"}', '{"user":7,"amount":1,"source":" POS "}'])
    rows = sorted(decode_messages(raw).collect())
    assert (rows[0].user, rows[0].source) == ("a", "web")
    assert (rows[1].user, rows[1].source) == ("7", " POS ")


def test_copies_collapse_and_retries_stay(spark):
    same = '{"user":"a","amount":10,"source":"web"}'
    raw = topic_frame(spark, [same, same])
    doubled = raw.unionByName(raw.limit(1))
    assert decode_messages(doubled).count() == 2


def test_verdict_lines_for_the_guide_samples(spark):
    payloads = [
        '{"user": "user2", "amount": 150, "source": "ATM"}',
        '{"user": "user1", "amount": 750, "source": "bank"}',
        '{"user": "user3", "amount": 200, "source": "mobile"}',
        '{"user":"u","amount":120.0,"source":null}',
        '{"amount":true}',
        b"\xff{bad",
        None,
    ]
    lines = [r.line for r in sorted(verdict_lines(topic_frame(spark, payloads)).collect())]
    assert lines == [
        "[OK] User=user2 Amount=150 Source=ATM",
        "[FRAUD] User=user1 Amount=750 Source=bank",
        "[OK] User=user3 Amount=200 Source=mobile",
        "[OK] User=u Amount=120.0 Source=None",
        "[OK] User=None Amount=True Source=None",
        "[SKIPPED] Invalid message: �{bad",
        "[SKIPPED] Invalid message: ",
    ]


def test_field_kinds(spark):
    payloads = ['{"user":"a","amount":1,"source":null}', '{"user":1.5,"amount":120.0,"source":[1]}',
                '{"user":{},"amount":false}', "[1]"]
    kinds = [tuple(r)[1:] for r in sorted(message_field_kinds(topic_frame(spark, payloads)).collect())]
    assert kinds == [
        ("string", "integer", "null"),
        ("fraction", "fraction", "array"),
        ("object", "boolean", "missing"),
        ("unreadable", "unreadable", "unreadable"),
    ]


def test_repeated_keys_do_not_depend_on_earlier_jobs(spark):
    body = '{"txn_id":"a","amount":1,"amount":2}'
    posts = spark.createDataFrame([(1, T0, body)], ALERT_POST)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    assert alert_totals(parse_posts(posts)).first().total_volume == 2
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    assert decode_messages(topic_frame(spark, [body])).first().amount == 2


@pytest.mark.parametrize(
    ("amount", "verdict"),
    [("500", "OK"), ("500.0", "OK"), ("500.00000000000001", "FRAUD"), ("499.99999999999999999", "OK"), ("5.001e2", "FRAUD"),
     ("12345678901234567890123456789012345678.5", "FRAUD"), ("-12345678901234567890.5", "OK"), ("1000.5", "FRAUD"), ("5e2", "OK")],
)
def test_amounts_compare_without_rounding(spark, amount, verdict):
    assert classify_messages(topic_frame(spark, [f'{{"amount":{amount}}}'])).first().verdict == verdict


@pytest.mark.parametrize(
    ("message", "printed"),
    [
        ('{"amount":120.0,"meta":{"amount":120.00}}', "120.0"),
        ('{"meta":{"amount":120.00,"x":["{",{"amount":120.000}]},"amount" : 120.0}', "120.0"),
        ('{"amount":7.5,"memo":"\\"amount\\":7.50","amount":7.500}', "7.500"),
        ('{"memo":"' + "x" * 20000 + '","amount":7.50,"list":[{"amount":7.5}]}', "7.50"),
        ('{"amount":1.50e1}', "1.50e1"),
    ],
)
def test_numbers_print_as_the_message_writes_them(spark, message, printed):
    line = verdict_lines(topic_frame(spark, [message])).first().line
    assert line == f"[OK] User=None Amount={printed} Source=None"
