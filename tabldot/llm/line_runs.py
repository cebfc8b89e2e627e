"""Repeated runs of lines, found with a suffix array over line numbers.

Every line that occurs more than once gets a number that sorts as its hash. The suffix
array is built by prefix doubling: suffixes ranked by their first n lines are ranked by
2 n lines by sorting pairs of ranks. Equal suffixes then share a rank, and one of them, the
earliest, stands for all. The common prefixes of neighbours in the array tell how much each
shares with any other; suffixes with one common prefix form an interval of the array. The
earliest copy in an interval stays, and the lines of all later ones go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabldot.llm.texts import keep_lines, row_key
from tabldot.session import work_dir

#: Neighbours in the suffix array are compared in blocks of two to this power.
BLOCK_BITS = 16
PLACE = ("doc_id", "key", "at")


def _stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _in_order(values: DataFrame, rank: str) -> DataFrame:
    return values.orderBy(*values.columns).withColumn(rank, F.monotonically_increasing_id())


def _shared_lines(spark: SparkSession, documents: DataFrame, least_words: int, folder: str) -> DataFrame:
    """Lines with words that occur more than once, where enough of them stand together.

    ``id`` numbers a line's text, ``stretch`` the lines that stand together in a document.
    ``before`` counts the words in front of the line in its stretch.
    """
    norm = F.transform(
        F.split(F.col("text").cast("string"), "\n"),
        lambda x, i: F.struct(i.alias("line"), F.lower(F.trim(F.regexp_replace(x, "[ \t\x0b\x0c\r]+", " "))).alias("norm")),
    )
    lines = documents.where("text is not null").select(
        row_key("doc_id", "text").alias("key"), "doc_id", F.posexplode(F.filter(norm, lambda x: x["norm"] != "")).alias("at", "x")
    ).select(
        "key", "doc_id", "at", "x.line",
        F.xxhash64("x.norm").alias("hash"), F.hash("x.norm").alias("hash2"),
        (F.length("x.norm") - F.length(F.replace("x.norm", F.lit(" "), F.lit(""))) + 1).alias("words"),
    )
    lines = _stored(spark, lines, f"{folder}/all-lines")
    several = lines.groupBy("hash", "hash2").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    ids = _stored(spark, _in_order(several, "id"), f"{folder}/ids")
    shared = lines.join(ids, ["hash", "hash2"]).drop("hash", "hash2").dropDuplicates(["key", "at"])
    stretch = W.partitionBy("key", "stretch")
    rows = (
        shared.withColumn("stretch", F.col("at") - F.row_number().over(W.partitionBy("key").orderBy("at")))
        .withColumn("before", F.sum("words").over(stretch.orderBy("at")) - F.col("words"))
        .withColumn("all_words", F.sum("words").over(stretch)).where(F.col("all_words") >= least_words).drop("all_words")
    )
    return _stored(spark, rows, f"{folder}/lines")


def _with_ranks(spark: SparkSession, rows: DataFrame, lines: int, folder: str) -> DataFrame:
    """``rows`` with ``rank``: the place of the suffix that starts there, sorted by ``lines`` lines or more."""
    ahead = W.partitionBy("key", "stretch").orderBy("at")
    rows, size, n_ranks = rows.withColumn("rank", F.col("id")), 1, None
    while size < lines:
        pairs = rows.withColumn("next", F.coalesce(F.lead("rank", size).over(ahead), F.lit(-1)))
        ranks = _stored(spark, _in_order(pairs.select("rank", "next").distinct(), "new"), f"{folder}/ranks-{size}")
        before, n_ranks = n_ranks, ranks.count()
        if n_ranks == before:  # More lines tell no more suffixes apart.
            break
        longer = pairs.join(ranks, ["rank", "next"]).drop("rank", "next").withColumnRenamed("new", "rank")
        rows, size = _stored(spark, longer, f"{folder}/suffixes-{size}"), 2 * size
    return rows


def _common_prefix(a: Column, b: Column) -> Column:
    """How many first values two arrays share; null if one array is."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1)


def repeated_lines(spark: SparkSession, documents: DataFrame, least_words: int = 50) -> DataFrame:
    """(key, line): lines in a run of ``least_words`` words or more of which there is an earlier copy.

    Lines are compared in lower case without outer or doubled blanks. Lines without words
    don't count and don't end a run. Copies are ordered by doc_id, then by place.
    """
    folder = work_dir(spark, "line-runs")
    # Every line has a word, so no run needs more than least_words lines.
    rows = _with_ranks(spark, _shared_lines(spark, documents, least_words, folder), least_words, folder)
    first = rows.groupBy("rank").agg(F.min(F.struct(*PLACE)).alias("first")).select("first.key", "first.at", F.lit(True).alias("first"))

    # Prefixes with enough words: the shortest, and longer ones that need their first line for it.
    # Together those of all suffixes cover every run, whatever its length.
    stretch = W.partitionBy("key", "stretch").orderBy("at")
    ahead = stretch.rowsBetween(0, least_words - 1)
    start = F.col("before")
    enough = F.filter(
        F.transform("ends", lambda end, i: F.when(
            (end - start >= least_words)
            & ((end - start - F.col("words") < least_words) | (F.coalesce(F.get("ends", i - 1), start) - start < least_words)),
            i + 1,
        )),
        lambda n: n.isNotNull(),
    )
    suffixes = _stored(
        spark,
        # Joined by place: by rank, all copies of one suffix would meet in a task.
        rows.join(first, ["key", "at"], "left").withColumn("is_first", F.col("first").isNotNull())
        .withColumn("ids", F.collect_list("id").over(ahead))
        .withColumn("ends", F.collect_list(F.col("before") + F.col("words")).over(ahead))
        .withColumn("lengths", enough)
        .withColumn("ids", F.when(F.col("is_first") & (F.size("lengths") > 0), F.col("ids")))
        .select(*PLACE, "line", "stretch", "rank", "is_first", "ids", "lengths"),
        f"{folder}/suffix-array",
    )

    # At the edge of a block the neighbour is unknown, so nothing is ruled out there.
    array = W.partitionBy(F.shiftright("rank", BLOCK_BITS)).orderBy("rank")
    beside = [F.coalesce(_common_prefix(F.col("ids"), F.col(c)), F.size("ids")) for c in ("above", "below")]
    prefix = F.slice("ids", 1, F.col("n"))
    prefixes = (
        suffixes.where("ids is not null")
        .withColumn("above", F.lag("ids").over(array)).withColumn("below", F.lead("ids").over(array))
        .withColumn("common", F.greatest(*beside))
        .select(*PLACE, "ids", F.explode(F.filter("lengths", lambda n: n <= F.col("common"))).alias("n"))
        .select(*PLACE, "n", F.xxhash64(prefix).alias("hash"), F.hash(prefix).alias("hash2"))
    )
    prefixes = _stored(spark, prefixes, f"{folder}/prefixes")
    intervals = prefixes.groupBy("n", "hash", "hash2").agg(F.min(F.struct(*PLACE)).alias("kept"), F.count("*").alias("size"))
    intervals = _stored(spark, intervals.where("size > 1").drop("size"), f"{folder}/intervals")
    later = (
        prefixes.join(intervals, ["n", "hash", "hash2"])
        .where((F.col("kept.key") != F.col("key")) | (F.col("kept.at") != F.col("at")))
        .groupBy("key", "at").agg(F.max("n").alias("of_first"))
    )
    # A suffix that equals an earlier one goes as far as it counts, the earliest as far as another began like it.
    length = F.when(F.col("is_first"), F.col("of_first")).otherwise(F.array_max("lengths"))
    reached = F.max(F.col("at") + length).over(stretch.rowsBetween(1 - least_words, 0))
    runs = suffixes.drop("ids").join(later, ["key", "at"], "left").withColumn("reached", reached)
    return runs.where("reached > at").select("key", "line")


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, least_words: int = 50) -> DataFrame:
    """``documents`` without the lines of later copies; adds ``n_deleted``, the lines taken out.

    ``documents`` needs doc_id and text; all its rows and columns stay. A text all of whose lines
    go is empty. A null text stays null. Repeated rows, equal in doc_id and text, are one
    document: its first copy stays in each of them.
    """
    deleted = repeated_lines(spark, documents, least_words).groupBy("key").agg(F.sort_array(F.collect_list("line")).alias("deleted"))
    keyed = documents.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("key"))
    text = F.when(F.col("deleted").isNull(), F.col("row.text")).otherwise(keep_lines(F.col("row.text"), F.col("deleted")))
    return keyed.join(deleted, "key", "left").select(
        F.col("row").withField("text", text).alias("row"), F.coalesce(F.size("deleted"), F.lit(0)).alias("n_deleted")
    ).select("row.*", "n_deleted")
