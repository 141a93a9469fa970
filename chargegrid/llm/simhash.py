"""Near-duplicate documents by SimHash, found with Golay-code fuzzy keys.

``fingerprints`` reduces a text to 64 bits, ``link_fingerprints`` finds which
fingerprints differ in at most ``max_bits`` bits, ``near_duplicates`` groups the
documents.

Finding links without comparing all pairs: the fingerprint is cut into three
segments. Four differing bits over three segments leave some two segments with
at most two errors between them. Decoding a segment with the Golay code gives a
12-bit index, and two segments together a 24-bit key. Each fingerprint gets the
keys of every value one bit away from its own two segments. Two values two bits
apart have a value between them that is one bit from both, so they share its
key. Fingerprints that share a key are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.components import components
from chargegrid.llm.golay import near_indices
from chargegrid.llm.slices import slices
from chargegrid.llm.staging import staged
from chargegrid.llm.words import word_blocks

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MAX_BITS = 4  # what the three segments can guarantee
PAIR_RUN = 16
CROWD = 1 << 14  # fingerprints that one task compares with each other


def fingerprint(raw: bytes, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text: the majority bits of its word shingles' hashes."""
    ones, total, tail, short = np.zeros(64, np.int64), 0, [], True
    for words in word_blocks(raw.lower()):
        words = tail + words
        if len(words) >= shingle:
            short = False
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            hashes = [xxhash.xxh64_intdigest(joined[a:b], 42)
                      for a, b in zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist(), strict=True)]
            bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
            tail = words[len(words) - shingle + 1:]
        else:
            tail = words
    if short:
        return xxhash.xxh64_intdigest(b" ".join(tail), 42) if tail else 0
    return int.from_bytes(np.packbits(ones * 2 > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, key: str, shingle: int) -> DataFrame:
    """``key`` and ``fingerprint`` (a signed long with the 64 bits) of every document's whole ``text``.

    Words are lower-cased in A-Z only and split at ASCII white space. A text of
    fewer words than ``shingle`` counts as one shingle; a null text or one
    without words has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            texts = rows.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "id long, fingerprint long").withColumnRenamed("id", key)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All distinct keys of each fingerprint, flat, and how many each has."""
    near = [near_indices((prints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1), width) for at, width in SEGMENTS]
    keys = []
    for pair, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        keys += [pair << 24 | near[i] << 12 | near[j][:, :1], pair << 24 | near[i][:, :1] << 12 | near[j][:, 1:]]
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return keys[new], new.sum(axis=1)


def _pairs(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs inside short runs."""
    left, right = [], []
    for gap in range(1, int(sizes.max(initial=1))):
        long = sizes > gap
        runs, at = sizes[long] - gap, starts[long]
        first = np.repeat(at - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
        left.append(first)
        right.append(first + gap)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64),) * 2


def _spanning_links(prints: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect a long run as all its close pairs would.

    Walks outwards from one fingerprint at a time and never looks again at one
    that is reached, so a dense group costs little more than one pass.
    """
    left, right, rest = [], [], np.arange(len(prints))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            close = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
            if close.any():
                reached, rest = rest[close], rest[~close]
                left.append(np.full(len(reached), at))
                right.append(reached)
                queue.extend(reached.tolist())
    return left, right


def _links_of(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links inside the runs of equal keys; keys are sorted."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    starts, sizes = edges[:-1], np.diff(edges)
    short = (sizes > 1) & (sizes <= PAIR_RUN)
    a, b = _pairs(starts[short], sizes[short])
    close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
    left, right = [a[close]], [b[close]]
    for start, size in zip(starts[sizes > PAIR_RUN].tolist(), sizes[sizes > PAIR_RUN].tolist(), strict=True):
        one, other = _spanning_links(prints[start:start + size], max_bits)
        left += [x + start for x in one]
        right += [x + start for x in other]
    a, b = np.concatenate(left), np.concatenate(right)
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def spread_keys(keys: np.ndarray, values: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys for the pairs of blocks into which crowded keys are cut, and the row that each belongs to.

    A fingerprint belongs to one of its key's ``blocks`` (two or more) and gets
    a key for each other block, shared by the fingerprints of both. So any two
    fingerprints of a key still share one.
    """
    mixed = values.view(np.uint64)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    own = (mixed >> np.uint64(33)).astype(np.int64) % blocks
    rows = np.repeat(np.arange(len(keys)), blocks - 1)
    other = np.arange(len(rows)) - np.repeat(np.cumsum(blocks - 1) - (blocks - 1), blocks - 1)
    own = own[rows]
    other += other >= own
    return keys.astype(np.int64)[rows] << 36 | np.minimum(own, other) << 18 | np.maximum(own, other), rows


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between the ids of distinct fingerprints at most ``max_bits`` bits apart.

    ``prints`` has long columns ``id`` and ``fingerprint``, each fingerprint
    once. Not every close pair is listed, but any two are connected through
    links. A key's fingerprints come together sorted in one task, as 24 bytes
    each; texts and copies stay out of it. Keys are counted first, and those with
    over ``CROWD`` fingerprints are cut into blocks that meet in pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, times = np.unique(fuzzy_keys(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(times.astype(np.int64))], ["key", "times"])

    crowded = (prints.select("fingerprint").mapInArrow(count, "key int, times long").groupBy("key").agg(F.sum("times").alias("times"))
               .where(F.col("times") > CROWD).orderBy("key").toArrow())
    crowds = prints.sparkSession.sparkContext.broadcast((crowded["key"].to_numpy(), -(-crowded["times"].to_numpy() // (CROWD // 2))))

    def expand(batches: Iterator[pa.RecordBatch], split: bool) -> Iterator[pa.RecordBatch]:
        full, blocks = crowds.value
        for batch in batches:
            ids, values = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
            keys, counts = fuzzy_keys(values.view(np.uint64))
            keys, values, ids = keys.astype(np.int32), np.repeat(values, counts), np.repeat(ids, counts)
            if len(full):
                mine = np.isin(keys, full) == split
                keys, values, ids = keys[mine], values[mine], ids[mine]
            if split:
                keys, rows = spread_keys(keys, values, blocks[np.searchsorted(full, keys)])
                values, ids = values[rows], ids[rows]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values), pa.array(ids)], ["key", "fingerprint", "id"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            now = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if not len(now[0]):
                continue
            held.append(now)
            if held[0][0][0] == now[0][-1]:
                continue  # one key still runs on
            keys, values, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            last = int(np.searchsorted(keys, keys[-1]))
            held = [(keys[last:], values[last:], ids[last:])]
            yield _links_of(keys[:last], values[:last].view(np.uint64), ids[:last], max_bits)
        if held:
            keys, values, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            yield _links_of(keys, values.view(np.uint64), ids, max_bits)

    def matched(split: bool) -> DataFrame:
        return (prints.select("id", "fingerprint").mapInArrow(lambda x: expand(x, split), f"key {'long' if split else 'int'}, fingerprint long, id long")
                .repartition("key").sortWithinPartitions("key").mapInArrow(match, "a long, b long"))

    return matched(False).unionByName(matched(True)) if len(crowded) else matched(False)


def near_duplicates(docs: DataFrame, folder: str, key: str = "doc_id", shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer differing bits.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest key that a chain of links reaches, the document's own included. All
    texts with equal fingerprints are one node, so thousands of copies cost as
    much as one. Repeated keys keep their rows; an empty table gives no rows.
    """
    prints = staged(fingerprints(docs, key, shingle).withColumnRenamed(key, "id"), folder, "prints")
    nodes = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), folder, "nodes")
    roots = components(link_fingerprints(nodes, max_bits), folder)
    groups = staged(nodes.join(roots, nodes["id"] == roots["node"], "left")
                    .select("fingerprint", F.coalesce("root", "id").alias("component_id")), folder, "groups")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
