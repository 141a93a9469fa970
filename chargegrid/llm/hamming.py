"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments of 16 bits, and an index lists all codes
by the value of each. Searches look up segment values within a radius, from 0
upwards. After radius r every code at distance 4 * (r + 1) - 1 or less has been
seen, because one of its segments differs in at most r bits. A search stops once
its k-th smallest verified distance is covered in this way, so its answer is
exact, ties included.

The index is dealt out by segment and by the upper bits of its value, which make
a bucket. At each radius a search visits only buckets that can hold a value it
looks up, and reads only the codes that have such a value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.llm.staging import staged

SEGMENTS, WIDTH = 4, 16
UPPER, LOWER = 6, 10  # bits of a segment's value that choose its bucket, and the others
CODES_PER_BLOCK, SEARCHES_PER_BLOCK = 1 << 20, 1 << 18
PAIRS_AT_ONCE = 1 << 21


def sign_code(vector: Column) -> Column:
    """The signs of a vector's components as a long; null if it is null or has a null or NaN component.

    A vector of more than 64 components does not fit and raises an error.
    """
    bits = F.aggregate(vector, F.lit(0).cast("long"),
                       lambda code, x: F.shiftleft(code, 1).bitwiseOR((x > 0).cast("long")))
    wide = F.raise_error(F.lit("sign codes hold 64 components at most")).cast("long")
    return F.when(F.size(vector) > 64, wide).when(~F.exists(vector, lambda x: x.isNull() | F.isnan(x)), bits)


def _with_bits(width: int) -> list[np.ndarray]:
    """All numbers of ``width`` bits by how many of them are set."""
    values = np.arange(1 << width)
    return [values[np.bitwise_count(values) == n] for n in range(width + 1)]


def _runs(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut consecutive items into runs with a total size of about ``most``; an item larger than that has its own."""
    part = np.cumsum(sizes) // most
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    return (slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True))


def _nearest(owner: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each owner's ``k`` nearest different ids, ties by id."""
    by_id = np.lexsort((distance, ids, owner))
    fresh = np.diff(owner[by_id], prepend=-1) != 0
    fresh[1:] |= np.diff(ids[by_id]) != 0
    at = by_id[fresh]
    at = at[np.lexsort((ids[at], distance[at], owner[at]))]
    starts = np.flatnonzero(np.diff(owner[at], prepend=-1))
    return at[np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at)))) < k]


def _look_up(cell: pa.Table, bucket: int, radius: int, k: int) -> pa.Table:
    """For each search in a part of a bucket, its nearest codes whose segment differs in exactly ``radius`` bits."""
    asks, codes, ids = (cell[c].to_numpy() for c in ("asks", "code", "id"))
    segment, upper = divmod(bucket, 1 << UPPER)
    wanted, limit = codes[asks].view(np.uint64), ids[asks]  # a search has its largest useful distance for an id
    codes, ids = codes[~asks].view(np.uint64), ids[~asks]

    def value(of: np.ndarray) -> np.ndarray:
        return (of >> np.uint64(segment * WIDTH)).astype(np.int64) & ((1 << WIDTH) - 1)

    lower = value(codes) & ((1 << LOWER) - 1)
    order = np.argsort(lower, kind="stable")
    codes, ids = codes[order], ids[order]
    starts = np.searchsorted(lower[order], np.arange((1 << LOWER) + 1))
    left = radius - np.bitwise_count(value(wanted) >> LOWER ^ upper).astype(np.int64)  # bits to flip in the lower part
    out = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for bits, flips in enumerate(_with_bits(LOWER)):
        those = np.flatnonzero(left == bits)
        for at in range(0, len(those), PAIRS_AT_ONCE // len(flips)):
            part = those[at:at + PAIRS_AT_ONCE // len(flips)]
            looked = (value(wanted[part]) & ((1 << LOWER) - 1))[:, None] ^ flips
            sizes = starts[looked + 1] - starts[looked]
            for run in _runs(sizes.sum(axis=1), PAIRS_AT_ONCE):
                n, first = sizes[run].ravel(), starts[looked[run]].ravel()
                place = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                owner = np.repeat(part[run], sizes[run].sum(axis=1))
                distance = np.bitwise_count(codes[place] ^ wanted[owner]).astype(np.int64)
                useful = np.flatnonzero((distance <= limit[owner]) & (distance >= SEGMENTS * radius))  # nearer ones were seen before
                owner, place, distance = owner[useful], place[useful], distance[useful]
                best = _nearest(owner, distance, ids[place], k)
                out.append((wanted[owner[best]], ids[place[best]], distance[best]))
    found, near, distance = (np.concatenate(x) for x in zip(*out, strict=True))
    return pa.table({"code": found.view(np.int64), "id": near, "distance": distance})


def _by_bucket(codes: DataFrame, flip: Column) -> DataFrame:
    """Add ``bucket``: one row for each segment of ``code``, with the bits of ``flip`` turned in its upper part."""
    upper = F.expr(f"int(shiftrightunsigned(code, segment * {WIDTH} + {LOWER}) & {(1 << UPPER) - 1})")
    return (codes.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))))
            .withColumn("bucket", F.col("segment") * (1 << UPPER) + upper.bitwiseXOR(flip)).drop("segment"))


def _search(index: DataFrame, crowds: DataFrame, searches: DataFrame, radius: int, k: int) -> DataFrame:
    """What the open ``searches`` find at one radius: ``code``, ``id`` and ``distance``, some of them repeatedly."""
    flips = F.filter(F.sequence(F.lit(0), F.lit((1 << UPPER) - 1)), lambda flip: F.bit_count(flip).between(radius - LOWER, radius))
    asks = _by_bucket(searches.select("code", "limit", F.explode(flips).alias("flip")), F.col("flip")).drop("flip")
    groups = asks.groupBy("bucket").agg(F.ceil(F.count("*") / SEARCHES_PER_BLOCK).cast("int").alias("groups")).join(crowds, "bucket")

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def part(n: str) -> Column:
        return F.pmod(F.xxhash64("code"), F.col(n)).cast("int")

    asking = asks.join(groups, "bucket").select(
        "bucket", each("blocks").alias("block"), part("groups").alias("group"), F.lit(True).alias("asks"), "code", F.col("limit").alias("id"))
    asked = index.join(groups, "bucket").select(
        "bucket", part("blocks").alias("block"), each("groups").alias("group"), F.lit(False).alias("asks"), "code", "id")

    def look_up(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        return _look_up(cell, key[0].as_py(), radius, k)

    return asking.unionByName(asked).groupBy("bucket", "block", "group").applyInArrow(look_up, "code long, id long, distance long")


def nearest_codes(codes: DataFrame, queries: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` codes nearest to each query in Hamming distance, ties by id.

    Both tables have long columns ``id`` and ``code``; rows with a null are left
    out, and a query never finds its own id. Returns ``query_id``, ``rank`` from
    1, ``id`` and ``distance``; fewer than ``k`` ranks if there are fewer codes.
    Repeated rows count once. If an id has several codes, on either side, its
    distance is that of the nearest ones, and it still takes one rank only.

    Queries with equal codes share one search. Of equal codes only the ``k + 1``
    smallest ids are kept, since no answer can hold another one.
    """
    codes, queries = (t.select(F.col("id").cast("long").alias("id"), "code").dropna().distinct() for t in (codes, queries))
    most = k + 1  # a search may find the query itself
    smallest = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    kept = codes.withColumn("place", smallest).where(F.col("place") <= most).drop("place")
    index = staged(_by_bucket(kept.select("id", "code"), F.lit(0)), folder, "index")
    crowds = staged(index.groupBy("bucket").agg(F.ceil(F.count("*") / CODES_PER_BLOCK).cast("int").alias("blocks")), folder, "crowds")
    asked = staged(queries, folder, "queries")
    ids = index.select("id").distinct().limit(most).count()  # a search that has found so many can be judged complete
    searches, best = asked.select("code").distinct().withColumn("limit", F.lit(SEGMENTS * WIDTH).cast("long")), None
    for radius in range(WIDTH + 1):
        found = _search(index, crowds, searches, radius, most)
        found = (found if best is None else best.unionByName(found)).groupBy("code", "id").agg(F.min("distance").alias("distance"))
        rank = F.row_number().over(Window.partitionBy("code").orderBy("distance", "id"))
        best = staged(found.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank"), folder, f"best_{radius}")
        reached = best.groupBy("code").agg(F.count("*").alias("n"), F.max("distance").alias("farthest"))
        full = F.col("n") >= ids
        covered = full & (F.col("farthest") < SEGMENTS * (radius + 1))
        searches = staged(searches.select("code").join(reached, "code", "left").where(~F.coalesce(covered, F.lit(False))).select(
            "code", F.when(full, F.col("farthest")).otherwise(SEGMENTS * WIDTH).cast("long").alias("limit")), folder, f"open_{radius}")
        if searches.isEmpty():
            break
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    near = (asked.withColumnRenamed("id", "query_id").join(best, "code").where("id <> query_id")
            .groupBy("query_id", "id").agg(F.min("distance").alias("distance")))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", F.col("distance").cast("int").alias("distance"))
