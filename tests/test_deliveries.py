"""Redelivered records are dropped from streams by bitmaps of offsets."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from txnwatch.operators.deliveries import mark_seen


def test_bitmaps_equal_a_set():
    rng = np.random.default_rng(1)
    seen, known = None, set()
    for _ in range(40):
        places = rng.integers(0, 64, int(rng.integers(0, 12)))
        new, seen = mark_seen(seen, places, 64)
        for place, is_new in zip(places.tolist(), new.tolist(), strict=True):
            assert is_new == (place not in known)
            known.add(place)
        assert seen == b"" if len(known) == 64 else len(seen) == 8
    new, seen = mark_seen(seen, np.arange(64), 64)
    assert new.sum() == 64 - len(known) and seen == b""
