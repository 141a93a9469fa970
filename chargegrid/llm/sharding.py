"""Reproducible shuffle into shards by a keyed permutation of row numbers.

A Feistel network permutes the numbers from 0 to the next power of four;
results beyond the number of rows are permuted again until they fall inside
(cycle walking). The permutation needs no stored order: any row's shard and
slot can be computed from its number, and its number from shard and slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.staging import free_name, staged, with_row_number

ROUNDS = 6


def _scramble(half: np.ndarray, key: int) -> np.ndarray:
    """The round function: a 64-bit mix of one half and a round key."""
    x = half + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


def permute(numbers: np.ndarray, rows: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """Where each row number from 0 to ``rows - 1`` goes; with ``back``, where it comes from."""
    width = max(1, ((max(rows, 2) - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << width) - 1), np.uint64(width)
    keys = [(seed * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % (1 << 64) for r in range(ROUNDS)]
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for key in reversed(keys) if back else keys:
            if back:
                left, right = right ^ _scramble(left, key) & mask, left
            else:
                left, right = right, left ^ _scramble(right, key) & mask
        out[todo] = left << shift | right
        todo = todo[out[todo] >= rows]
    return out.astype(np.int64)


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    return F.arrow_udf(lambda x: pa.array(permute(x.to_numpy(zero_copy_only=False), rows, seed)), "long")(number)


def shard_rows(rows: DataFrame, order: list[str], shards: int, folder: str, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row, shuffled and dealt out evenly.

    Rows are numbered in the order of the columns ``order``, so the result does
    not depend on how the table is stored. Shard sizes differ by at most one and
    slots run from 0 without gaps. Rows equal in ``order`` may swap places. An
    empty table stays empty. Keep texts out of ``rows`` and join them afterwards.
    """
    clash = {"shard", "slot"} & {c.lower() for c in rows.columns}
    if clash:
        raise ValueError(f"columns {sorted(clash)} are already there")
    name = free_name(rows, "row_number")
    numbered = staged(with_row_number(rows, order, folder, name), folder, "numbered")
    place = permuted(F.col(name), numbered.count(), seed)
    return (numbered.withColumn(name, place).withColumn("shard", (F.col(name) % shards).cast("int"))
            .withColumn("slot", F.floor(F.col(name) / shards).cast("long")).drop(name))
