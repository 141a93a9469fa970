"""Flat token files and their token counts by document.

A token file is nothing but 16-bit token ids, each document followed by the
end-of-document id. No index says where documents begin. ``document_tokens``
finds the separators block by block in parallel. A document may span blocks, so
running totals over a file's blocks (a prefix scan) tell each block how many
documents ended before it and where the last of them ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.llm.bpe import codec
from chargegrid.llm.files import create, open_fs
from chargegrid.llm.staging import staged

ID_BYTES = 2
BLOCK_TOKENS = 1 << 22
BLOCKS_PER_TASK = 64


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int, key: str = "doc_id") -> DataFrame:
    """Encode whole texts into flat token files, one for each task.

    Returns ``path``, ``place`` (from 0) and ``key`` of every document. A null
    text is an empty document. The string of the end-of-document token in a text
    is ordinary text, so ``end`` only ever separates documents. Raises
    ValueError if the vocabulary needs more than 16 bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, place = None, None, 0
        for batch in batches:
            if out is None:
                path, _, out = create(f"{folder}/tokens", ".bin")
            for text in batch.column(1):
                ids = codec(tokenizer, special=False).encode(text.as_py() or "")
                if max(ids.max(initial=0), end) >= 1 << 8 * ID_BYTES:
                    raise ValueError("token ids need more than 16 bits")
                out.write(np.append(ids, end).astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(batch)), pa.array(np.arange(place, place + len(batch))), batch.column(0)],
                                             ["path", "place", "id"])
            place += len(batch)
        if out is not None:
            out.close()

    return staged(docs.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
                  .mapInArrow(run, "path string, place long, id long").withColumnRenamed("id", key), folder, "places")


def document_tokens(spark: SparkSession, files: DataFrame, folder: str, end: int, block: int = BLOCK_TOKENS) -> DataFrame:
    """Tokens of every document in flat token files, without the separator.

    ``files`` has the distinct ``path`` of each file. Returns ``path``,
    ``place`` and ``n_tokens``. Tokens after a file's last separator are an
    unfinished document and count as one more.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, inner = open_fs(path)
                starts = np.arange(0, fs.get_file_info(inner).size // ID_BYTES, block)
                yield pa.RecordBatch.from_pydict({"path": [path] * len(starts), "start": starts})

    def separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                fs, inner = open_fs(path)
                with fs.open_input_file(inner) as file:
                    ids = np.frombuffer(file.read_at(block * ID_BYTES, start * ID_BYTES), "<u2")
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([start]), pa.array([start + len(ids)]),
                                                  pa.array([start + np.flatnonzero(ids == end)], pa.list_(pa.int64()))],
                                                 ["path", "start", "stop", "ends"])

    blocks = staged(files.select("path").mapInArrow(lengths, "path string, start long"), folder, "blocks")
    n = blocks.count()
    tasks = max(1, n // BLOCKS_PER_TASK, min(n, spark.sparkContext.defaultParallelism))
    found = staged(blocks.repartition(tasks, "path", "start")
                   .mapInArrow(separators, "path string, start long, stop long, ends array<long>"), folder, "separators")
    order = Window.partitionBy("path").orderBy("start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select("path", "start", "stop", F.size("ends").alias("n"), F.element_at("ends", F.when(F.size("ends") > 0, -1)).alias("last"))
    scan = staged(scan.select("path", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_place"),
                              F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last_end"),
                              F.lead("start").over(order).isNull().alias("final")), folder, "scan")
    ends = F.when(F.col("final") & (F.coalesce(F.element_at("ends", F.when(F.size("ends") > 0, -1)), "last_end") < F.col("stop") - 1),
                  F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    whole = found.join(scan, ["path", "start"]).withColumn("ends", ends)
    begins = F.concat(F.array("last_end"), "ends")
    return (whole.select("path", "first_place", F.posexplode(F.arrays_zip(F.col("ends").alias("stop"), F.slice(begins, 1, F.size("ends")).alias("begin"))))
            .select("path", (F.col("first_place") + F.col("pos")).alias("place"), (F.col("col.stop") - F.col("col.begin") - 1).alias("n_tokens")))
