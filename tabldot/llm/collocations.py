"""Phrases whose words occur together far more often than chance, per language.

Texts are dealt into shards of bounded size. Most pairs of words are too rare to be part of
any frequent phrase. So the shards first agree on which words and pairs are frequent: every
shard sends a short key and a count of each, dealt out by key, and gets back the keys
that all shards together hold often enough. Two words may share a key; that only lets a
rare pair through, to be counted in full later.

What is left of a shard is indexed: its suffixes are sorted, and the words before them
form the Burrows-Wheeler transform. Suffixes that begin with the same phrase form an
interval. All intervals are extended to the left at once, word by word up to the
longest phrase, which gives every phrase with its count. The counts are
summed over the shards by longer keys, one shard that holds a frequent phrase spells it
out, and phrases are scored from the sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabldot.llm.decontaminate import suffix_order
from tabldot.session import ship_package, work_dir

#: Bytes that no UTF-8 text holds: the first ends a piece of text and a language, the second a name.
END, BETWEEN = b"\xff", b"\xfe"
#: Lower-cases A-Z and marks what ends a piece.
NORMAL = bytes(END[0] if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bytes of text split into words at once.
CHUNK = 1 << 20
#: Bytes of text for each part in which keys are compared; such a part holds some 10 million keys at most.
BYTES_PER_PART = 16 << 20


class Shard:
    """Texts as word numbers, with 0 where a piece ends. A word has one number in each language."""

    def __init__(self):
        self.names: list[bytes] = [b""]
        self.by_language: dict[bytes, Numbers] = {}
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes, language: bytes) -> None:
        if language not in self.by_language:
            self.by_language[language] = Numbers(self.names, language)
        number = self.by_language[language].__getitem__
        start = 0
        while start < len(text):
            # Cut at a blank or where a piece ends, so that no word is torn.
            stop = start + CHUNK
            while stop < len(text) and text[stop] not in b" \t\n":
                stop += 1
            words = text[start:stop].translate(NORMAL).replace(END, b" \xff ").split()
            self.parts.append(np.fromiter(map(number, words), np.int32, len(words)))
            start = stop
        self.parts.append(np.zeros(1, np.int32))
        self.size += len(text)


class Numbers(dict):
    """Numbers of the words of a language, given out as words come."""

    def __init__(self, names: list[bytes], language: bytes):
        super().__init__({END: 0})
        self.names, self.language = names, language

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(self.language + END + word)
        return number


def _packed(values: np.ndarray) -> bytes:
    """Few bits for small numbers, as the shards pass through Spark's memory and shuffles."""
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(values))


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _keys(numbers: np.ndarray, names: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys of every word by number, and of every pair of neighbours, 0 if a piece ends between."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
    first, second = numbers[:-1], numbers[1:]
    pairs = (words[first] * np.uint64(0x9E3779B97F4A7C15)) ^ words[second]
    pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    pairs[(first == 0) | (second == 0)] = 0
    return words, np.append(pairs, np.uint64(0))


SHARD_ROWS = pa.schema([("kind", pa.string()), ("shard", pa.int64()), ("part", pa.int64()), ("a", pa.binary()), ("b", pa.binary())])


def _count_keys(shard: Shard, number: int, part_bits: int, least: int) -> Iterator[pa.RecordBatch]:
    """The shard itself, then its keys and their counts, by part. Of a key, its first ``part_bits`` + 32 bits count."""
    numbers = np.concatenate(shard.parts)
    words, pairs = _keys(numbers, shard.names)
    times = np.bincount(numbers, minlength=len(words))[1:]
    short = np.uint64(32 - part_bits)
    pair_keys, pair_times = np.unique(pairs[pairs != 0] >> short, return_counts=True)
    keys, times = np.concatenate([words[1:] >> short, pair_keys]), np.concatenate([times, pair_times])
    order = np.argsort(keys)
    keys, times = keys[order], np.minimum(times[order], least).astype(np.int32)
    yield pa.RecordBatch.from_pylist(
        [{"kind": "text", "shard": number, "part": 0, "a": _packed(numbers), "b": BETWEEN.join(shard.names)}], SHARD_ROWS
    )
    cuts = np.searchsorted(keys, np.arange((1 << part_bits) + 1, dtype=np.uint64) << np.uint64(32))
    low = keys.astype(np.uint32)
    rows = [
        {"kind": "keys", "shard": number, "part": part, "a": low[start:stop].tobytes(), "b": _packed(times[start:stop])}
        for part, (start, stop) in enumerate(zip(cuts, cuts[1:])) if start < stop
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, SHARD_ROWS)


def _make_shards(shard_bytes: int, part_bits: int, least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, number = Shard(), TaskContext.get().partitionId() << 32
    for batch in batches:
        for text, language in zip(batch.column(0), batch.column(1)):
            shard.add(text.as_buffer().to_pybytes(), language.as_buffer().to_pybytes())
            if shard.size >= shard_bytes:
                yield from _count_keys(shard, number, part_bits, least)
                shard, number = Shard(), number + 1
    if shard.parts:
        yield from _count_keys(shard, number, part_bits, least)


def _frequent_keys(least: int, rows: pa.Table) -> pa.Table:
    """For each shard, those of its keys in this part that all shards together hold ``least`` times or more."""
    keys = [np.frombuffer(x, np.uint32) for x in rows["a"].to_pylist()]
    times = np.concatenate([_unpacked(x, np.int32) for x in rows["b"].to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    enough = (np.bincount(place, times) >= least)[place]
    ends = np.cumsum([len(k) for k in keys])
    own = [k[enough[end - len(k) : end]].tobytes() for k, end in zip(keys, ends)]
    return pa.table({"shard": rows["shard"], "part": rows["part"], "a": pa.array(own, pa.binary())})


def phrase_intervals(numbers: np.ndarray, most_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, place of one occurrence, and count of every phrase of 2 to ``most_words`` words.

    ``numbers`` ends with 0, and phrases hold no 0.
    """
    order = suffix_order(numbers)
    row_of = np.full(len(numbers), -1)
    row_of[order] = np.arange(len(order))
    before = np.where(order > 0, numbers[order - 1], 0)
    # Where the suffix that is one word longer stands; -1 if a piece begins here.
    longer = np.where(before > 0, row_of[order - 1], -1)
    first_word = numbers[order]
    phrase = first_word.astype(np.int64)  # the interval of every row, by the phrase that it begins with
    for length in range(2, most_words + 1):
        rows = np.flatnonzero((longer >= 0) & (phrase >= 0))
        rest = np.full(len(order), -1)
        rest[longer[rows]] = phrase[rows]
        found = np.flatnonzero(rest >= 0)
        if not len(found):
            return
        # Suffixes are sorted, so equal phrases stand together: same first word, same interval of the rest.
        new = np.append(True, (rest[found[1:]] != rest[found[:-1]]) | (first_word[found[1:]] != first_word[found[:-1]]))
        phrase = np.full(len(order), -1)
        phrase[found] = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        yield length, order[found[starts]], np.diff(np.append(starts, len(found)))


def _phrase_keys(words: np.ndarray, numbers: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key of the phrase of ``length`` words at each place, from the keys of the words."""
    keys = words[numbers[places]]
    for ahead in range(1, length):
        keys = (keys * np.uint64(0x9E3779B97F4A7C15)) ^ words[numbers[places + ahead]]
        keys ^= keys >> np.uint64(29)
    return keys


class Vocabulary:
    """Two independent keys of the words of a shard, and of its languages behind them.

    One key tells phrases apart. The other deals them out to parts, whose number grows with
    the texts, so that more texts do not bring more phrases with the same keys.
    """

    def __init__(self, names: list[bytes], part_bits: int):
        self.part_bits = part_bits
        languages = sorted({n.split(END)[0] for n in names[1:]})
        self.names = [*names, *[language + END for language in languages]]
        self.n_words = len(names)
        self.keys, self.parts = (
            np.fromiter((xxhash.xxh3_64_intdigest(n, seed) for n in self.names), np.uint64, len(self.names)) for seed in (1, 2)
        )

    def of(self, numbers: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Key and part of the phrases at the places."""
        spread = _phrase_keys(self.parts, numbers, places, length) * np.uint64(0xD6E8FEB86659FD93)
        part = spread >> np.uint64(64 - self.part_bits) if self.part_bits else np.zeros(len(places), np.uint64)
        return _phrase_keys(self.keys, numbers, places, length), part.astype(np.int64)


def _by_part(shard: int, parts: np.ndarray, keys: np.ndarray, times: np.ndarray) -> list[dict]:
    order = np.lexsort((keys, parts))
    parts, keys, times = parts[order], keys[order], times[order]
    starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else []
    return [
        {"shard": shard, "part": int(parts[start]), "a": keys[start:stop].tobytes(), "b": _packed(times[start:stop])}
        for start, stop in zip(starts, [*starts[1:], len(parts)])
    ]


KEY_ROWS = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("a", pa.binary()), ("b", pa.binary())])


def _count_phrases(part_bits: int, most_words: int, text: pa.Table, frequent: pa.Table) -> pa.Table:
    """Counts in a shard of its frequent words and of all phrases made of frequent pairs, and of all words of each language."""
    if not text.num_rows:
        return KEY_ROWS.empty_table()
    numbers, names = _unpacked(text["a"][0].as_py(), np.int32), text["b"][0].as_py().split(BETWEEN)
    keys = [np.frombuffer(x, np.uint32).astype(np.uint64) | np.uint64(part << 32)
            for part, x in zip(frequent["part"].to_pylist(), frequent["a"].to_pylist())]
    known = np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]))
    short = np.uint64(32 - part_bits)

    def is_frequent(own: np.ndarray) -> np.ndarray:
        place = np.searchsorted(known, own >> short)
        return known[np.minimum(place, len(known) - 1)] == own >> short if len(known) else np.zeros(len(own), bool)

    words, pairs = _keys(numbers, names)
    times, vocabulary = np.bincount(numbers, minlength=len(names)), Vocabulary(names, part_bits)
    every = np.arange(len(vocabulary.names))
    language = {name: i for i, name in enumerate(vocabulary.names[len(names) :])}
    totals = np.bincount([language[n.split(END)[0] + END] for n in names[1:]], times[1:], len(language)).astype(np.int64)
    single = np.append(np.flatnonzero(is_frequent(words[1:])) + 1, every[len(names) :])
    found = [(*vocabulary.of(every, single, 1), np.append(times, totals)[single])]

    goes_on = (pairs != 0) & is_frequent(pairs)
    kept = np.flatnonzero(goes_on | np.append(False, goes_on[:-1]))
    if len(kept):
        left = np.insert(numbers[kept], np.flatnonzero(~goes_on[kept]) + 1, 0)
        for length, places, counts in phrase_intervals(left, most_words):
            found.append((*vocabulary.of(left, places, length), counts))
    keys, parts, times = (np.concatenate(x) for x in zip(*found))
    return pa.Table.from_pylist(_by_part(text["shard"][0].as_py(), parts, keys, times.astype(np.int64)), KEY_ROWS)


def _sum_phrases(least: int, rows: pa.Table) -> pa.Table:
    """The phrases of a part that all shards together hold ``least`` times or more, each with its count for one of its shards."""
    keys = [np.frombuffer(x, np.uint64) for x in rows["a"].to_pylist()]
    times = np.concatenate([_unpacked(x, np.int64) for x in rows["b"].to_pylist()])
    distinct, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, place, times)
    enough = totals >= least
    holder = np.repeat(np.arange(len(keys)), [len(k) for k in keys])[first]
    found = []
    for row, shard in enumerate(rows["shard"].to_pylist()):
        own = enough & (holder == row)
        if own.any():
            found += _by_part(shard, np.full(own.sum(), rows["part"][0].as_py()), distinct[own], totals[own])
    return pa.Table.from_pylist(found, KEY_ROWS)


PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n_words", pa.int32()), ("times", pa.int64())])


def _name_phrases(part_bits: int, most_words: int, text: pa.Table, wanted: pa.Table) -> pa.Table:
    """The words of the phrases whose keys are wanted of this shard."""
    if not text.num_rows or not wanted.num_rows:
        return PHRASES.empty_table()
    numbers, names = _unpacked(text["a"][0].as_py(), np.int32), text["b"][0].as_py().split(BETWEEN)
    keys = [np.frombuffer(x, np.uint64) for x in wanted["a"].to_pylist()]
    parts = np.repeat(wanted["part"].to_numpy(), [len(k) for k in keys])
    keys, times = np.concatenate(keys), np.concatenate([_unpacked(x, np.int64) for x in wanted["b"].to_pylist()])
    order = np.lexsort((parts, keys))
    keys, parts, times = keys[order], parts[order], times[order]
    vocabulary, open_, rows = Vocabulary(names, part_bits), np.ones(len(keys), bool), []

    def look_up(own: np.ndarray, places: np.ndarray, length: int) -> None:
        own_keys, own_parts = vocabulary.of(own, places, length)
        at = np.minimum(np.searchsorted(keys, own_keys), len(keys) - 1)
        # Two parts may hold the same key.
        for at in (at, np.minimum(at + 1, len(keys) - 1)):
            same = np.flatnonzero((keys[at] == own_keys) & (parts[at] == own_parts) & open_[at])
            found, first = np.unique(at[same], return_index=True)
            open_[found] = False
            for key, place in zip(found, places[same[first]]):
                language, *_ = vocabulary.names[own[place]].split(END)
                phrase = b" ".join(vocabulary.names[n].split(END)[1] for n in own[place : place + length])
                rows.append((language.decode(), phrase.decode(), length if phrase else 0, int(times[key])))

    look_up(np.arange(len(vocabulary.names)), np.arange(1, len(vocabulary.names)), 1)
    inside = numbers != 0
    for length in range(2, most_words + 1):
        # Places from which so many words follow in the same piece.
        inside = inside[:-1] & (numbers[length - 1 :] != 0)
        look_up(numbers, np.flatnonzero(inside), length)
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), PHRASES)], schema=PHRASES) if rows else PHRASES.empty_table()


def frequent_phrases(
    spark: SparkSession, documents: DataFrame, least: int = 100, most_words: int = 5, shard_bytes: int = 8 << 20
) -> DataFrame:
    """(lang, phrase, n_words, times): every phrase of up to ``most_words`` words that ``documents`` hold ``least`` times or more.

    A phrase lies within a piece of text: what stands between two of ``.,;:!?`` or line breaks. Its
    words are joined by single blanks. Overlapping occurrences all count. The empty phrase occurs
    once for each word of the language.
    """
    ship_package(spark)
    folder = work_dir(spark, "phrases")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    rows = documents.select(text, F.coalesce(F.col("lang").cast("string"), F.lit("und")).cast("binary").alias("lang"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min(32, max(0, math.ceil(math.log2(max(1, size) / BYTES_PER_PART))))
    rows.mapInArrow(
        partial(_make_shards, shard_bytes, part_bits, least), "kind string, shard long, part long, a binary, b binary"
    ).write.partitionBy("kind").parquet(f"{folder}/shards")
    shards = spark.read.schema("shard long, part long, a binary, b binary, kind string").parquet(f"{folder}/shards")
    texts = shards.where("kind = 'text'").groupBy("shard")
    schema = "shard long, part long, a binary, b binary"
    frequent = shards.where("kind = 'keys'").groupBy("part").applyInArrow(lambda rows: _frequent_keys(least, rows), "shard long, part long, a binary")
    counted = texts.cogroup(frequent.groupBy("shard")).applyInArrow(lambda text, keys: _count_phrases(part_bits, most_words, text, keys), schema)
    summed = counted.groupBy("part").applyInArrow(lambda rows: _sum_phrases(least, rows), schema)
    texts.cogroup(summed.groupBy("shard")).applyInArrow(
        lambda text, keys: _name_phrases(part_bits, most_words, text, keys), "lang string, phrase string, n_words int, times long"
    ).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


def collocations(
    spark: SparkSession,
    documents: DataFrame,
    least: int = 100,
    most_words: int = 5,
    absorbed_percent: int = 100,
    per_language: int = 2000,
    **options: int,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``per_language`` phrases that hold together best.

    ``documents`` needs text and lang. Of a phrase of two words or more that occurs ``a`` times, the first words
    occur ``l`` times and the rest ``r`` times, where the phrase is cut so that the score is
    least. The score is 1000 a n / (l r), rounded down, in a language of ``n`` words. A phrase is left out if
    a longer one that holds it occurs at least ``absorbed_percent`` % as often. Ties go to the more
    frequent phrase, then to the lesser in byte order.

    A null text is empty and a null language is ``und``. Repeated rows count each time. Other
    columns are ignored.
    """
    found = frequent_phrases(spark, documents, least, most_words, **options)
    # Written on its own, so that Spark sees how small it is: one row for each language.
    path = work_dir(spark, "languages")
    found.where("n_words = 0").select("lang", F.col("times").alias("n")).write.parquet(path)
    totals = spark.read.parquet(path)
    phrases = found.where("n_words > 1").select("lang", "phrase", "n_words", F.col("times").alias("a"))
    words = F.split("phrase", " ")
    parts = found.where("n_words > 0")
    first = parts.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l"))
    rest = parts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("n_words")), " ").alias("rest"),
    )
    # Decimals, as the products may pass 64 bits.
    score = F.expr("(cast(1000 * a as decimal(38, 0)) * n) div (cast(l as decimal(38, 0)) * r)").alias("score")
    scored = (
        cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    )
    # No phrase occurs more often than one that it holds, so those longer by one word decide.
    shorter = F.array(*[F.array_join(F.slice(words, start, F.col("n_words") - 1), " ") for start in (1, 2)])
    longer = phrases.where("n_words > 2").select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * absorbed_percent, F.lit(True))
    )
    best = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
