"""Prepare a corpus for training: clean, deduplicate, decontaminate, mix, encode.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the other tables. All but the last return documents with unchanged
columns. ``run`` writes each stage's result as Parquet into the session's
checkpoint folder and reads it again for the next stage.

Rows with a null ``doc_id`` pass the filtering stages. Where rows share a ``doc_id``,
equal and nearly equal texts count once and different ones all stay; what is found
toxic or leaked goes with all rows of its ``doc_id``. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summit.llm import decontamination, logistic, mixing, queries, similarity_join, token_files, toxicity
from summit.session import new_work_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in the first column of ``dropped``."""
    gone = dropped.select(F.col(dropped.columns[0]).alias("gone_id")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("gone_id"), "left_anti")


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the classifier chain finds toxic."""
    labels = queries.toxicity_labels(spark, data_dir)
    sample = logistic.labelled_sample(docs.select("doc_id", "text"), labels, queries.SAMPLE_ROWS)
    scores = toxicity.score_documents(docs, toxicity.fit_chain(sample, queries.TOXICITY_CHAIN))
    return _without(docs, scores.where("toxic >= 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        groups = similarity_join.similar_groups(named, words=5, percent=80).checkpoint()
        return _without(docs, groups.where("doc_id <> component_id"))
    # An id with several texts doesn't tell them apart, so each text gets a key of its own.
    keyed = named.withColumn("text_key", F.xxhash64("doc_id", "text")).dropDuplicates(["text_key"])
    groups = similarity_join.similar_groups(keyed, words=5, percent=80, id_col="text_key").select(F.col("doc_id").alias("text_key"), "component_id").checkpoint()
    members = keyed.select("text_key", "doc_id").join(groups, "text_key")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.text_key")
    return keyed.join(first, "text_key", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return _without(docs, decontamination.find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take whole documents from each source by its target weight, repeating them up to three times."""
    return mixing.take_documents(mixing.mix_sources(docs), whole=True).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as files of token sequences; return where each one's ids lie."""
    manifest = token_files.write_token_files(docs, queries.word_tokenizer_file(), by_piece=True)
    return token_files.read_token_files(spark, manifest)


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
