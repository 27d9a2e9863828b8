"""Counting each record position once on a stream, however often it is delivered.

Offsets already seen are kept as ranges, one state entry for each block of
``BLOCK`` offsets of a topic partition.  As long as offsets follow each other,
an entry holds one range, whatever the number of records; every skipped number
adds one.  A redelivered record is recognised at any later time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK = 1 << 20


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which distinct sorted ``offsets`` lie in none of the ranges, and the ranges with them.

    Ranges are sorted, apart from each other, and include their ``ends``.
    """
    at = np.searchsorted(starts, offsets, "right") - 1
    new = (at < 0) | (offsets > ends[at]) if len(starts) else np.ones(len(offsets), dtype=bool)
    first, last = (np.concatenate([a, offsets[new]]) for a in (starts, ends))
    order = np.argsort(first)
    first, last = first[order], last[order]
    gap = np.flatnonzero(first[1:] > last[:-1] + 1)
    return new, first[np.r_[0, gap + 1]] if len(first) else first, last[np.r_[gap, len(last) - 1]] if len(last) else last


def _unseen(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(x, dtype=np.int64) for x in (state.get if state.exists else ([], [])))
    for rows in batches:
        rows = rows.drop_duplicates("offset").sort_values("offset")
        new, starts, ends = add_offsets(starts, ends, rows["offset"].to_numpy())
        yield rows[new]
    state.update((starts.tolist(), ends.tolist()))


def once_per_position(records: DataFrame) -> DataFrame:
    """The stream's rows with a ``partition`` and ``offset`` that were not there before."""
    types = dict(records.dtypes)
    # pandas has no 64-bit integers with nulls, so these travel as text.
    text = [c for c, t in types.items() if t == "bigint" and c != "offset"]
    packed = records.withColumns({c: F.col(c).cast("string") for c in text} | {"_block": F.floor(F.col("offset") / BLOCK)})
    fresh = packed.groupBy("partition", "_block").applyInPandasWithState(
        _unseen, packed.schema, "starts array<bigint>, ends array<bigint>", "append", GroupStateTimeout.NoTimeout
    )
    return fresh.select([F.col(c).cast(t).alias(c) for c, t in types.items()])
