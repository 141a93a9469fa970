"""Remove passages of several lines that occur elsewhere in the corpus.

A text is cut into chunks of lines at places that depend only on the lines
around them: a rolling hash over neighbouring lines is compared with the hashes
beside it, and a chunk starts where it is smallest. A long passage is therefore
cut alike wherever it stands, and every chunk has two lines or more. Besides,
the shortest run of lines with over 50 words from every line on, and up to every
line, counts as a chunk of its own. These runs do not depend on the lines around
them and together cover every line of a passage of over 50 words, however few
lines it has. Of equal chunks the first in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.marks import marks_of
from chargegrid.llm.slices import slices
from chargegrid.llm.staging import staged, with_room

LONG = 50  # words


def chunk_starts(lines: list[bytes]) -> list[int]:
    """First lines of a text's chunks, and the number of lines at the end."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
    rolling = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]  # of lines i and i + 1
    rolling ^= rolling >> np.uint64(32)
    low = np.flatnonzero((rolling[1:-1] < rolling[:-2]) & (rolling[1:-1] < rolling[2:])) + 1
    return [0, *low[(low >= 2) & (low <= len(lines) - 2)].tolist(), len(lines)]


def long_runs(lines: list[bytes]) -> set[tuple[int, int]]:
    """First line and end of the shortest runs of over ``LONG`` words from and up to every line.

    Runs begin and end at lines with words, but for those that begin in the gap
    after such a line, so many empty lines cost little.
    """
    before = np.cumsum([0, *(len(line.split(None, LONG)) for line in lines)])  # words, of which a line counts up to LONG + 1
    worded = np.diff(before) > 0
    starts = np.flatnonzero(worded | np.concatenate([[False], worded[:-1]]))
    ends = np.searchsorted(before, before[starts] + LONG + 1)
    stops = np.flatnonzero(worded) + 1
    heads = np.searchsorted(before, before[stops] - LONG - 1, side="right") - 1
    whole, full = ends <= len(lines), heads >= 0
    return {*zip(starts[whole].tolist(), ends[whole].tolist(), strict=True), *zip(heads[full].tolist(), stops[full].tolist(), strict=True)}


def _chunks(text: str | None) -> Iterator[tuple[int, int, bytes]]:
    raw = (text or "").encode()
    lines = raw.split(b"\n")
    runs = long_runs(lines)
    if len(lines) > 1:
        starts = chunk_starts(lines)
        runs.update(zip(starts, starts[1:], strict=False))
    at = [0, *accumulate(len(line) + 1 for line in lines)]
    for a, b in runs:
        yield a, b - a, raw[at[a]:at[b] - 1]


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))


def repeated_chunks(docs: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Chunks that repeat an earlier one: ``key``, ``first_line`` and ``n_lines``.

    Earlier means a smaller key, or further up in the same text without a line in
    common. Chunks are counted by a 128-bit digest. The bytes of those that seem to repeat are then
    compared: a group counts only if its smallest and its largest byte string
    are the same. Chunks without any word are left alone. Both aggregates
    combine within each task first, so a passage that a third of all documents
    share arrives as one row a task.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"id": pa.int64(), "first_line": pa.int32(), "n_lines": pa.int32(), "digest": pa.binary()}
        for rows in slices(batches):
            yield _batch([(i, first, lines, xxhash.xxh3_128_digest(chunk))
                          for i, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True)
                          for first, lines, chunk in _chunks(text.as_py()) if chunk.strip()], types)

    found = staged(texts.mapInArrow(places, "id long, first_line int, n_lines int, digest binary"), folder, "chunks")
    often = staged(found.groupBy("digest").agg(F.count("*").alias("times"), F.min(F.struct("id", "first_line")).alias("first"))
                   .where("times > 1").drop("times"), folder, "often")
    lead = F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long").alias("lead")
    marks = docs.sparkSession.sparkContext.broadcast(marks_of(often.select(lead), "lead"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"digest": pa.binary(), "chunk": pa.binary()}
        rows, size = [], 0
        for text in (text for part in slices(batches) for text in part.column(1)):
            chunks = [chunk for _, _, chunk in _chunks(text.as_py())]
            digests = [xxhash.xxh3_128_digest(chunk) for chunk in chunks]
            marked = marks.value.has(np.frombuffer(b"".join(digests), ">u8")[::2].astype(np.uint64))
            for digest, chunk in compress(zip(digests, chunks, strict=True), marked.tolist()):
                rows.append((digest, chunk))
                size += len(chunk)
                if size > 1 << 24:
                    yield _batch(rows, types)
                    rows, size = [], 0
        yield _batch(rows, types)

    same = staged(texts.mapInArrow(contents, "digest binary, chunk binary").groupBy("digest")
                  .agg((F.min("chunk") == F.max("chunk")).alias("same")).where("same").drop("same"), folder, "same")
    first = staged(often.join(same, "digest", "left_semi"), folder, "first")
    apart = (F.col("id") != F.col("first.id")) | (F.col("first_line") >= F.col("first.first_line") + F.col("n_lines"))
    return found.join(first, "digest").where(apart).select(F.col("id").alias(key), "first_line", "n_lines")


def _cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(texts, repeats, strict=True):
        text, gone = text.as_py(), set(gone.as_py() or ())
        if gone and text is not None:
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        out.append(text)
    return pa.array(out, pa.string())


def dedup_lines(docs: DataFrame, folder: str, key: str = "doc_id", removed: str = "lines_removed") -> DataFrame:
    """Cut passages of whole lines that repeat an earlier one out of ``text``.

    Keeps every row and column and adds ``removed``, the number of lines cut. A
    text that repeats others from end to end becomes empty. Null texts and
    single lines of up to 50 words stay as they are. Rows that share a key count
    as one document: exact copies of a row stay whole.
    """
    line = F.explode(F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1))
    repeats = staged(repeated_chunks(docs, folder, key).select(F.col(key).alias(f"{removed}_key"), line.alias("line"))
                     .groupBy(f"{removed}_key").agg(F.collect_set("line").alias(f"{removed}_at")), folder, "repeats")
    at = F.col(f"{removed}_at")  # only texts that have it go to Python
    once = F.arrow_udf(_cut, "string").asNondeterministic()  # else Spark cuts again for every later filter on the text
    cut = F.when(at.isNotNull(), once(F.when(at.isNotNull(), docs["text"].cast("string")), at)).otherwise(docs["text"])
    # A shuffled hash join at every size: documents move once and are never sorted, whether few or many hold repeats.
    repeats = with_room(repeats, f"{removed}_key", F.size(at))
    return (docs.join(repeats.hint("shuffle_hash"), docs[key] == repeats[f"{removed}_key"], "left")
            .select(*[cut.alias(c) if c == "text" else docs[c] for c in docs.columns],
                    F.when(at.isNotNull(), F.size(at)).otherwise(0).cast("long").alias(removed)))
