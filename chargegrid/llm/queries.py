"""The training-data operators applied to the stored tables.

Each job reads its whole table under ``data_dir`` and returns one row for each
document, page or vector. Intermediate tables go to the shared folder of the
session.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm import bpe, hamming, language, lines, mixing, phrases, sharding, simhash, tokenfiles, vectors, warc, windows
from chargegrid.session import run_dir

SOURCE_WEIGHTS = [5, 2, 1]
SHARDS = 40
END_OF_DOCUMENT = 50256
QUERY_EVERY = 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document, repeats counted."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"), run_dir(spark, "mix_documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then list the records as the archives hold them."""
    archives = warc.archive_pages(_table(spark, data_dir, "pages"), run_dir(spark, "archive_pages"))

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).cast("long")

    return warc.read_archives(spark, archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"), "verified")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sharded = sharding.shard_rows(rows, ["doc_id", "text_crc32", "size"], SHARDS, run_dir(spark, "shard_documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and group those that are almost alike."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), run_dir(spark, "near_duplicate_documents")).select(
        "doc_id", "fingerprint", "component_id")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into token ids and decode them again; digests stand for both."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, tokenizer_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the ten others whose sign codes differ in the fewest bits."""
    codes = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), hamming.sign_code(F.col("embedding")).alias("code"))
    near = hamming.nearest_codes(codes, codes.where(F.col("id") % QUERY_EVERY == 0), run_dir(spark, "nearest_embedding_codes"))
    return near.select(F.col("query_id").alias("vec_id"), "rank", F.col("id").alias("neighbour_id"), "distance")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train(docs.where(~F.col("held_out")).select(F.col("doc_id").alias("key"), "text", "lang"))
    return language.with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to flat token files, then count each one's tokens from its separators."""
    folder = run_dir(spark, "document_token_counts")
    places = tokenfiles.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_file(), END_OF_DOCUMENT)
    counts = tokenfiles.document_tokens(spark, places.select("path").distinct(), folder, END_OF_DOCUMENT)
    return places.join(counts, ["path", "place"]).select("doc_id", "n_tokens")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings of a label that point almost the same way."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"), run_dir(spark, "near_duplicate_embeddings"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of whole lines that stand in an earlier one."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.dedup_lines(docs, run_dir(spark, "documents_without_repeated_lines")).select("doc_id", "lines_removed", "text")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return phrases.collocations(_table(spark, data_dir, "documents").select("lang", "text"), run_dir(spark, "document_phrases"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words or more; a digest stands for the rest of its text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return windows.without_repeated_passages(docs, run_dir(spark, "documents_without_repeated_passages")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
