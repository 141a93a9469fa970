"""Streaming station recommendations for route requests as they arrive.

Requests are read as a stream with the declared schema. Each micro-batch
is validated, recommended against the static station and road-leg tables
with the batch recommender, and written to partitions named by batch id,
so a replayed batch overwrites its own output. Spark's streaming state
remembers which request ids have come in, so a redelivered request is
dropped without looking at past results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargegrid import schemas
from chargegrid.operators import recommend as rec


def _overwrite_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def start_request_stream(spark: SparkSession, source: str, stations: DataFrame, road_legs: DataFrame, root: str,
                         k: int = rec.DEFAULT_K, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    recs_path, rej_path = os.path.join(root, "recommendations"), os.path.join(root, "rejected")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rejected = rec.request_validate(batch).where(~F.col("is_valid")).select("request_id", "reject_reason")
        _overwrite_batch(rejected.withColumn("batch_id", F.lit(batch_id)), rej_path)
        _overwrite_batch(rec.recommend_station(batch, stations, road_legs, k).withColumn("batch_id", F.lit(batch_id)),
                         recs_path)
        batch.unpersist()

    reader = spark.readStream.schema(schemas.REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source).dropDuplicates(["request_id"]).writeStream.foreachBatch(handle) \
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def recommendation_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "recommendations")).drop("batch_id")


def rejected_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "rejected")).drop("batch_id")
