"""A training corpus from raw documents, in five stages.

Each stage takes what the one before it left, decides, and returns documents with the same
columns; the last returns token ids. ``run`` writes every stage's documents to the shared
work folder and reads them back, so a lost executor never sets the pipeline back
by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.llm.byte_pairs import encode_texts, multilingual_ranks, token_table
from tabldot.llm.decontaminate import find_passages
from tabldot.llm.languages import identify_languages, learn_languages
from tabldot.llm.line_runs import remove_repeated_lines
from tabldot.llm.near_duplicates import near_duplicates
from tabldot.session import small_batches, work_dir


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and its length, as ``columns``."""
    new = docs.withColumn("text", text)
    return (new.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else new).select(columns)


def _has_words(text: str) -> Column:
    return F.coalesce(F.trim(F.translate(text, "\t\n\r", "   ")) != "", F.lit(False))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike all languages that ``lang`` names."""
    small_batches(spark)
    rows = docs.select(F.struct("*").alias("doc_id"), "text")
    found = identify_languages(spark, rows, learn_languages(spark, docs))
    return found.where("not rejected").select("doc_id.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out runs of lines that an earlier document holds; drop documents of which nothing is left."""
    left = remove_repeated_lines(spark, docs).where((F.col("n_deleted") == 0) | _has_words("text"))
    return _with_text(left, F.col("text"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    small_batches(spark)
    key = F.struct("doc_id", F.xxhash64("text"))
    found = near_duplicates(spark, docs.select(key.alias("doc_id"), "text"))
    first = found.select(F.col("component_id").alias("key")).distinct()
    # Rows equal in doc_id and text share the key; one of them stays.
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of benchmark items out of the texts; drop documents of which nothing is left."""
    small_batches(spark)
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("doc_id"), "text")
    found = find_passages(spark, rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), cut=True)
    left = found.where((F.size("spans") == 0) | _has_words("text"))
    return _with_text(left.select("doc_id.*", "text"), F.col("text"), docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids): the token ids of every document."""
    small_batches(spark)
    # The workers still hold memory of the stages before.
    encoded = encode_texts(docs, token_table(spark, multilingual_ranks()), kept_results=80_000)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("byte-level BPE encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return what the last one gives."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
