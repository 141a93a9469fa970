"""Turn raw documents into a deduplicated, mixed and tokenized training corpus.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame.
``run`` writes every stage's result and reads it again as the next one's input.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm import bpe, language, lines, mixing, simhash
from chargegrid.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from chargegrid.llm.staging import free_name, staged, with_room
from chargegrid.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language, such as numbers and symbols only, and fill in missing ``lang``.

    Without a single labelled document there is nothing to judge by, and all stay.
    """
    model = language.train(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    if not model.languages:
        return docs
    found, score = free_name(docs, "found"), free_name(docs, "score")
    return (language.with_language(docs, model, found, score).where(F.col(found) != language.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", found)).select(*docs.columns))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; texts of which nothing is left go."""
    removed = free_name(docs, "lines_removed")
    return (lines.dedup_lines(docs, run_dir(spark, "corpus_lines"), removed=removed)
            .where((F.col(removed) == 0) | (F.trim("text") != "")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates.

    Documents are told apart by id and text together, so texts that share an id
    are judged on their own, and of equal rows one stays.
    """
    folder, row = run_dir(spark, "corpus_near_duplicates"), free_name(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = staged(simhash.near_duplicates(rows.select(row, "text"), folder, row), folder, "groups_by_row")
    known = rows.select(row, "doc_id").distinct().join(groups.select(row, F.col("component_id").alias("group")).distinct(), row)
    first = known.groupBy("group").agg(F.min(F.struct("doc_id", row))[row].alias("first"))
    dropped = staged(known.join(first, "group").where(F.col(row) != F.col("first")).select(row), folder, "dropped")
    # A shuffled hash join at every size: documents move once and are never sorted.
    kept = rows.join(with_room(dropped, row).hint("shuffle_hash"), row, "left_anti")
    repeated = groups.groupBy(row).count().where("count > 1")
    return (kept if repeated.isEmpty() else kept.dropDuplicates([row])).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    folder = run_dir(spark, "corpus_mix")
    pick = mixing.pick_number(F.col("doc_id"))
    copies = free_name(docs, "copies")
    sized = staged(docs.select("source", mixing.word_count(F.col("text")).alias("size"), pick.alias("pick")), folder, "sized")
    targets = mixing.share_targets(mixing.cycled_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), SOURCE_WEIGHTS))
    taken = mixing.with_copies(docs, mixing.thresholds(sized, targets, folder), F.col("source"), pick, copies)
    return taken.withColumn(copies, F.explode(F.array_repeat(F.lit(1), F.col(copies).cast("int")))).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    coded = bpe.round_trip(docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")), tokenizer_file())
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), (F.col("decoded") == F.col("text")).alias("exact"))


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("mix", mixed_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), folder, name)
    return docs
