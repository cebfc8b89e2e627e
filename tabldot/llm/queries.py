"""The operators applied to a folder of tables: ``<root>/documents.parquet`` and its companions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.llm.archives import read_archives, write_archives
from tabldot.llm.byte_pairs import decode_ids, encode_texts, multilingual_ranks, token_table
from tabldot.llm.collocations import collocations
from tabldot.llm.decontaminate import find_passages
from tabldot.llm.languages import fold, identify_languages, learn_languages
from tabldot.llm.line_quality import rate_documents
from tabldot.llm.line_runs import remove_repeated_lines
from tabldot.llm.near_duplicates import near_duplicates
from tabldot.llm.pseudonyms import pseudonymise_texts
from tabldot.llm.shards import shuffle_into_shards
from tabldot.llm.toxicity import learn_toxicity, score_toxicity
from tabldot.session import work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _sha256_of_list(values: Column) -> Column:
    return F.sha2(F.array_join(values, ",").cast("binary"), 256)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return rate_documents(_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    found = find_passages(spark, _table(spark, root, "documents"), _table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _sha256_of_list(F.col("items")).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def texts_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    return remove_repeated_lines(spark, _table(spark, root, "documents")).select("doc_id", "n_deleted", "text")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language; a third of the documents is held out of the training."""
    documents = _table(spark, root, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    model = learn_languages(spark, documents.where(~F.col("held_out")))
    rows = documents.select(F.struct("doc_id", "held_out").alias("doc_id"), "text")
    return identify_languages(spark, rows, model).select("doc_id.*", "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labelled documents is held out of the training."""
    documents = _table(spark, root, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    labels = _table(spark, root, "labels").where(fold("doc_id", 4) != 2).select("doc_id", "toxic")
    model = learn_toxicity(spark, documents, labels)
    rows = documents.select(F.struct("doc_id", "held_out").alias("doc_id"), "text")
    return score_toxicity(spark, rows, model).select(
        "doc_id.*", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_windows"
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and its place there after a uniform shuffle into 16 shards."""
    return shuffle_into_shards(spark, _table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    table = token_table(spark, multilingual_ranks())
    return decode_ids(encode_texts(_table(spark, root, "documents"), table), table).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256_of_list(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_pseudonyms(spark: SparkSession, root: str, key: bytes) -> DataFrame:
    """Every document with pseudonyms in place of the personal data in its text. Whoever has the key can undo them."""
    return pseudonymise_texts(spark, _table(spark, root, "documents"), key)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicates."""
    return near_duplicates(spark, _table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words belong together."""
    return collocations(spark, _table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as found in archives that were written from the table."""
    pages, folder = _table(spark, root, "pages"), work_dir(spark, "archives")
    write_archives(spark, pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")), folder)
    as_id = lambda name: F.col(name).cast(pages.schema["page_id"].dataType)
    return read_archives(spark, folder, with_payload=False).select(
        as_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", as_id("refers_to").alias("refers_to"), "problem"
    )
