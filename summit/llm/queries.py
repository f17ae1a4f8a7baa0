"""The operators of this subpackage applied to whole tables.

Each function takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from summit.llm import (
    decontamination,
    fingerprints,
    line_dedup,
    logistic,
    mixing,
    neighbours,
    ngram_lm,
    pseudonyms,
    ranked_search,
    similarity_join,
    site_quality,
    token_counts,
    token_files,
    toxicity,
    vector_codes,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


#: Labelled documents that classifiers are fitted on, at most.
SAMPLE_ROWS = 12_000


def word_tokenizer_file() -> str:
    """The lower-casing word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mix of the sources takes."""
    mixed = mixing.mix_sources(_documents(spark, data_dir).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's lines, how many of them were dropped as shared, and a digest of the rest."""
    docs = _documents(spark, data_dir)
    kept = line_dedup.apply_keep_bitmaps(docs, line_dedup.line_keep_bitmaps(docs), digest=True)
    return kept.withColumnRenamed("text", "kept_sha256")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each one's ids lie."""
    manifest = token_files.write_token_files(_documents(spark, data_dir), word_tokenizer_file(), by_piece=True)
    return token_files.read_token_files(spark, manifest)


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "set a secret key of your own") -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return fingerprints_beside_next(_documents(spark, data_dir))


def fingerprints_beside_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they and the next text's are.

    In the edited copy, the second half is replaced by the beginning of the next
    document in falling order of ids. Every row gives one row: a null id comes last,
    different texts with one id follow each other by their hashes, and repeated rows
    share their next document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("key"), text.alias("text"))
    sizes = docs.groupBy("key").agg(F.max(F.length("text")).cast("long").alias("n_chars"), F.count("*").alias("copies"))
    links = neighbours.with_previous_key(sizes, "key", "next_key")
    repeated = not links.where("copies > 1").isEmpty()
    if repeated:
        docs = docs.dropDuplicates(["key"])
    sketched = fingerprints.with_sketch(docs, "text", "sketch")
    # What the next document gives: its sketch, and as many characters as are replaced.
    takers = links.select(F.col("next_key").alias("key"), F.col("key").alias("taker"), "n_chars", "copies")
    given = sketched.join(takers, "key")
    given = given.select(F.col("taker").alias("key"), "n_chars", "copies", F.col("sketch").alias("next_sketch"), F.expr("substring(text, 1, cast(n_chars div 2 as int))").alias("insert"))
    both = sketched.join(given, "key").withColumn("edited", F.expr("concat(substring(text, 1, cast(n_chars - n_chars div 2 as int)), insert)"))
    both = fingerprints.with_sketch(both.drop("text", "insert"), "edited", "edited_sketch")
    if repeated:
        both = both.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return both.select(
        F.col("key.doc_id").alias("doc_id"),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint("sketch").alias("fingerprint"),
        fingerprints.fingerprint("edited_sketch").alias("edited_fingerprint"),
        fingerprints.resemblance("sketch", "edited_sketch").alias("near_edited"),
        fingerprints.resemblance("sketch", "next_sketch").alias("near_next"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return similarity_join.similar_groups(_documents(spark, data_dir), words=4, percent=85)


#: Labelled traits that the toxicity chain predicts, in this order.
TOXICITY_CHAIN = ["low_quality", "toxic"]


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled documents with a 0/1 column for each link of the chain."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic, and whether that rejects it."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    sample = logistic.labelled_sample(docs, toxicity_labels(spark, data_dir), SAMPLE_ROWS)
    scores = toxicity.score_documents(docs, toxicity.fit_chain(sample, TOXICITY_CHAIN))
    return scores.select("doc_id", "low_quality", "toxic", (F.col("toxic") >= 0.5).alias("is_toxic"))


def benchmark_passages_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and edits."""
    return decontamination.find_passages(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality from its text and its site (source, then language), and whether to keep it."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    weights = site_quality.fit_quality(logistic.labelled_sample(docs.select("doc_id", "text"), labels, SAMPLE_ROWS))
    judged = site_quality.judge_documents(docs, weights, "source", "lang")
    return judged.withColumn("keep", F.col("quality") >= 0.5)


def page_text(html: Column) -> Column:
    """What a reader sees of a page: no scripts, styles, menus, comments and tags."""
    text = F.regexp_replace(html, r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, "<[^>]*>", " ")
    for entity, sign in {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}.items():
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return text


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web page's quality from its text and from the other pages of its host and first folder.

    The text classifier is fitted on the labelled documents. A page whose address
    names no host belongs to the host "".
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    sample = logistic.labelled_sample(_documents(spark, data_dir).select("doc_id", "text"), labels, SAMPLE_ROWS)
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    folder = F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*/([^/?#]+)/", 1)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", host.alias("host"), folder.alias("folder"), page_text(F.col("html")).alias("text"))
    judged = site_quality.judge_documents(pages, site_quality.fit_quality(sample), "host", "folder", id_col="page_id")
    return judged.withColumnRenamed("doc_id", "page_id").withColumn("keep", F.col("quality") >= 0.5)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model that a seventh of them is held out from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    scored = ngram_lm.score_texts(_documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as four bytes, with its error, that of its label, and a digest of the codebooks."""
    coded, books = vector_codes.encode_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    coded = coded.checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    found = coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


#: Tokens that a model takes at a time.
CONTEXT_TOKENS = 512


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens, and whether it exceeds a model's context."""
    counts = token_counts.count_tokens(_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
