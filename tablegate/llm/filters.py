"""A set of hashes as a bit filter of fixed size: small enough to send to every task, whatever the set's size.

A hash outside the set may pass, so what passed is still joined with the set itself.  With very many members more passes
and the filter saves less, but nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.texts import mix


def _place(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - bits)).astype(np.int64)


def bit_filter(keys: DataFrame, bits: int) -> np.ndarray:
    """The filter of a one-column frame of hashes, 2**bits bits; the driver receives a 64th as many words at most."""
    name = keys.columns[0]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_place(batch.column(name).to_numpy().view(np.uint64), bits))], ["place"])

    words = keys.mapInArrow(places, "place long").groupBy(F.shiftright("place", 6).alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("value")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[found.column("word").to_numpy()] = found.column("value").to_numpy()
    return out.view(np.uint8)


def passes(members: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for each hash that may be in the set."""
    place = _place(hashes, len(members).bit_length() + 2)
    return (members[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
