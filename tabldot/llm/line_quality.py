"""Quality rules that find lines repeated over many documents of a host.

Navigation, notices and other boilerplate stand on many pages of one site. Each line is
reduced to a hash, the distinct texts that hold it are counted for every host, and lines above the
limit count as removed. A document that loses most of its words is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabldot.llm.texts import keep_lines, row_key

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5


def _bind(value: Column, use) -> Column:
    """``use`` applied to ``value`` as a lambda variable, which Spark computes only once."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def words_of(text: Column) -> Column:
    """Words between blanks, as an array; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS)), " +"), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of five words that the array holds more than once."""

    def covered(windows: Column) -> Column:
        places = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _bind(
            places, lambda p: F.filter(p, lambda x, k: (x["h"] == F.get(p, k + 1)["h"]) | (x["h"] == F.get(p, k - 1)["h"]))
        )
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, i: F.struct(
                (i + REPEAT_WORDS).alias("end"), (a["n"] + i + REPEAT_WORDS - F.greatest(i, a["end"])).alias("n")
            ),
            lambda a: a["n"],
        )

    def count(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - REPEAT_WORDS + 1, F.lit(0)))
        windows = F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, REPEAT_WORDS)]))
        # Most texts repeat nothing, and counting the distinct windows is cheap.
        return _bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return _bind(words, count)


def _documents(documents: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return documents.select(
        "doc_id", text.alias("text"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        row_key("doc_id", "source", "text").alias("key"),
    )


def frequent_lines(documents: DataFrame, least_texts: int = 20, share: float = 0.005) -> DataFrame:
    """(key, line, n_chars): the lines of each document that too many texts of its host hold.

    The limit is ``share`` of the host's distinct texts, ``least_texts`` at least; exact copies
    of a text count once, for they say nothing about its lines.
    """
    rows = _documents(documents)
    line = F.lower(F.trim(F.regexp_replace("raw", "[ \t\x0b\x0c\r]+", " ")))
    lines = (
        rows.where("text is not null")
        .select("key", "host", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("line", "raw"))
        .withColumn("norm", line).where("norm != ''")
        .select("key", "host", "copy", "line", F.xxhash64("norm").alias("hash"), F.length(_without(F.col("raw"), BLANKS)).alias("n_chars"))
    )
    texts = rows.select("host", F.xxhash64("text").alias("copy")).distinct().groupBy("host").agg(F.count("*").alias("n_texts"))
    frequent = (
        lines.select("host", "hash", "copy").distinct()
        .groupBy("host", "hash").agg(F.count("*").alias("n"))
        .where(F.col("n") > least_texts)
        .join(texts, "host").where(F.col("n") > share * F.col("n_texts"))
        .select("host", "hash")
    )
    return lines.join(frequent, ["host", "hash"], "left_semi").select("key", "line", "n_chars").distinct()


def rate_documents(documents: DataFrame, least_left: float = 0.5, **limits) -> DataFrame:
    """One row for every row of ``documents`` (doc_id, text, source), the host being ``source``.

    Returned are doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a word that repeat
    an earlier one), n_repeat_words (in runs of five words found again in the text),
    n_frequent_lines and frequent_chars (in lines above their host's limit), base_failed (under ten
    words, or over a fifth of them repeated) and kept: the base rules hold and at least
    ``least_left`` of the characters stand in other lines.

    A null text has no words, so it fails. A null source is a host of its own. Repeated rows each
    get their row. Other columns are ignored.
    """
    removed = frequent_lines(documents, **limits).groupBy("key").agg(
        F.count("*").alias("n_frequent_lines"), F.sum("n_chars").alias("frequent_chars")
    )
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: _without(x, BLANKS) != "")
    rated = (
        _documents(documents)
        .withColumn("words", words_of(F.col("text")))
        .select(
            "doc_id", "key",
            F.size("words").cast("long").alias("n_words"),
            F.length(_without(text, BLANKS)).cast("long").alias("word_chars"),
            (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
            _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        )
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    )
    return rated.join(removed, "key", "left").drop("key").fillna(0, ["n_frequent_lines", "frequent_chars"]).withColumn(
        "kept", ~F.col("base_failed") & (F.col("word_chars") - F.col("frequent_chars") >= least_left * F.col("word_chars"))
    )


def remove_frequent_lines(documents: DataFrame, **limits) -> DataFrame:
    """``documents`` with their frequent lines taken out of ``text``; all columns and rows stay."""
    removed = frequent_lines(documents, **limits).groupBy("key").agg(F.sort_array(F.collect_list("line")).alias("deleted"))
    keyed = documents.select(F.struct("*").alias("row"), row_key("doc_id", "source", "text").alias("key"))
    text = F.when(F.col("deleted").isNull(), F.col("row.text")).otherwise(keep_lines(F.col("row.text"), F.col("deleted")))
    return keyed.join(removed, "key", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")
