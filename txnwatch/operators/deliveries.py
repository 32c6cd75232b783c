"""Drop redelivered topic records for ever, with about a bit of state per record.

Offsets of a topic partition are dense, so what a stream has seen is a bitmap. The
state holds one per topic, partition and block of offsets. Once a block is complete,
its bitmap is given up and only the block's key stays.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

BLOCK = 1 << 14
_NO_OFFSET, _NO_TIME = -1, -(2**63)


def mark_seen(seen: bytes | None, places: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, bytes]:
    """Which of ``places`` in a block are new, and the bitmap with them; an empty bitmap is a complete one."""
    if seen == b"":
        return np.zeros(len(places), bool), b""
    bits = np.zeros(block, np.uint8) if seen is None else np.unpackbits(np.frombuffer(seen, np.uint8))
    new = np.zeros(len(places), bool)
    new[np.unique(places, return_index=True)[1]] = True
    new &= bits[places] == 0
    bits[places] = 1
    return new, b"" if bits.all() else np.packbits(bits).tobytes()


def first_deliveries(records: DataFrame) -> DataFrame:
    """The first copy of each record of a stream of ``topic, partition, offset, timestamp, value``.

    A copy is dropped however late it comes. Records without an offset count as one.
    """
    offset = F.coalesce("offset", F.lit(_NO_OFFSET))
    # As numbers, times keep their full range on the way through pandas.
    plain = records.select(
        "topic",
        "partition",
        offset.alias("offset"),
        F.coalesce(F.unix_micros("timestamp"), F.lit(_NO_TIME)).alias("micros"),
        "value",
        F.floor(offset / BLOCK).alias("block"),
    )

    def unseen(key, batches, state):
        seen = bytes(state.get[0]) if state.exists else None
        for batch in batches:
            new, seen = mark_seen(seen, batch["offset"].to_numpy() % BLOCK)
            yield batch.loc[new]
        state.update((seen,))

    kept = plain.groupBy("topic", "partition", "block").applyInPandasWithState(
        unseen, plain.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )
    return kept.select(
        "topic",
        "partition",
        F.nullif("offset", F.lit(_NO_OFFSET)).alias("offset"),
        F.timestamp_micros(F.nullif("micros", F.lit(_NO_TIME))).alias("timestamp"),
        "value",
    )
