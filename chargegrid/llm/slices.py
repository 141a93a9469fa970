"""Adding computed columns in Arrow batches, a few rows at a time.

Spark hands a Python worker up to ten thousand rows at once. With whole
documents that is a lot of text, so results are built and returned for short
slices of a batch, and only the text itself is ever held for the whole batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_ROWS = 256


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, a few at a time."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def with_columns(df: DataFrame, work: Callable[[pa.RecordBatch], list[pa.Array]], added: str) -> DataFrame:
    """``df`` with the columns that ``work`` returns for each slice; ``added`` declares them."""
    schema = T.StructType([*df.schema.fields, *T.StructType.fromDDL(added).fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, *work(part)], names)

    return df.mapInArrow(run, schema)
