"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter n-grams, weighted by TF-IDF and scaled to length 1.
Each language has a few centroids, found by spherical k-means among its labelled texts.
The language of the centroid with the largest cosine wins. A text is rejected if it lies
much farther from every centroid than labelled texts of about its length do, measured on
texts that the centroids were not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.llm.texts import in_share, text_slices, with_id
from tabldot.session import ship_package

N_GRAMS = 1 << 13
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
#: Part of the labelled texts taken for odd ones, whose cosines say nothing about their length.
ODD = 0.02
#: Share of the least cosine of the other labelled texts that a text must reach.
SLACK = 0.7


def gram_counts(text: bytes) -> np.ndarray | None:
    """Counts of the hashed 2- and 3-byte letter grams of a text; None if it has no letter."""
    lower = text.decode("utf-8", "replace").lower()
    if not any(map(str.isalpha, lower)):
        return None
    data = np.frombuffer(b" " + lower.encode().translate(_LETTERS) + b" ", np.uint8)
    counts = np.zeros(N_GRAMS, np.int64)
    for start in range(0, len(data), 1 << 20):
        part = data[start : start + (1 << 20) + 2].astype(np.uint32)
        pairs = part[:-1] | part[1:] << 8
        triples = pairs[:-1] | part[2:] << 16
        for grams in (pairs[: 1 << 20], triples):
            # Multiplying by an odd constant spreads the grams; the upper bits are the bucket.
            counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(19), minlength=N_GRAMS)
    counts[(0x202020 * 2654435761 & 0xFFFFFFFF) >> 19] = 0
    return counts


@dataclass
class Centroids:
    languages: np.ndarray  # of each centroid
    vectors: np.ndarray
    idf: np.ndarray
    floors: np.ndarray  # least cosine accepted, by the binary logarithm of the number of grams

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine and rejection of each row of gram counts."""
        cosines = scaled(counts, self.idf) @ self.vectors.T
        best = cosines.argmax(1)
        cosine = np.clip(cosines[np.arange(len(best)), best], 0, 1)
        return self.languages[best], cosine, cosine < self.floors[size_class(counts)]


def size_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(1), 1)).astype(int).clip(0, 31)


def scaled(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts.astype(np.float32)) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class GramCounts:
    """Gram counts of several texts without their zeros; indexing by rows gives these in full."""

    def __init__(self, grams: pa.ListArray, times: pa.ListArray):
        self.ends = np.append(0, np.cumsum(pc.list_value_length(grams).to_numpy(zero_copy_only=False)))
        self.grams, self.times = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int32) for x in (grams, times))

    def __len__(self) -> int:
        return len(self.ends) - 1

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(rows), N_GRAMS), np.int32)
        for own, row in zip(counts, rows):
            part = slice(self.ends[row], self.ends[row + 1])
            own[self.grams[part]] = self.times[part]
        return counts


def _slices(rows: np.ndarray) -> list[np.ndarray]:
    """Rows in groups small enough to be held in full."""
    return [rows[k : k + 256] for k in range(0, len(rows), 256)]


def _fitted(counts: np.ndarray | GramCounts, languages: np.ndarray, rows: np.ndarray, per_language: int) -> Centroids:
    """Centroids of some rows that accept every text. Only one language's vectors are held at a time."""
    texts_with = sum((counts[part] > 0).sum(0) for part in _slices(rows))
    idf = np.log((1 + len(rows)) / (1 + texts_with)).astype(np.float32) + 1
    names, centres = [], []
    for name in np.unique(languages[rows]):
        own = np.concatenate([scaled(counts[part], idf) for part in _slices(rows[languages[rows] == name])])
        centre = own[np.linspace(0, len(own) - 1, min(per_language, len(own))).astype(int)]
        for _ in range(15):
            nearest = (own @ centre.T).argmax(1)
            kept = np.unique(nearest)
            sums = np.stack([(nearest == k).astype(np.float32) @ own for k in kept])
            centre = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        names += [name] * len(centre)
        centres.append(centre)
    return Centroids(np.array(names, object), np.concatenate(centres), idf, np.zeros(32, np.float32))


def fit_centroids(counts: np.ndarray | GramCounts, languages: np.ndarray, per_language: int = 4) -> Centroids:
    everything = np.arange(len(counts))
    model = _fitted(counts, languages, everything, per_language)
    # Half of each language is measured against centroids of the other half, if there are two texts.
    cosine, half = np.full(len(counts), np.nan), np.full(len(counts), -1)
    for name in np.unique(languages):
        own = np.flatnonzero(languages == name)
        if len(own) > 1:
            half[own] = np.arange(len(own)) % 2
    for k in (0, 1) if (half >= 0).any() else ():
        other = _fitted(counts, languages, np.flatnonzero(half == 1 - k), per_language)
        for part in _slices(np.flatnonzero(half == k)):
            cosine[part] = other.predict(counts[part])[1]
    sizes = np.concatenate([size_class(counts[part]) for part in _slices(everything)])
    for k in range(32):
        near = cosine[(abs(sizes - k) <= 1) & ~np.isnan(cosine)]
        # Too few labelled texts of this length tell nothing: accept all.
        model.floors[k] = SLACK * np.quantile(near, ODD) if len(near) >= 20 else 0
    return model


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches, "text", 8 << 20):
        found = [gram_counts(t) for t in texts]
        grams = [None if c is None else np.flatnonzero(c) for c in found]
        times = [None if c is None else c[g] for c, g in zip(found, grams)]
        yield pa.RecordBatch.from_arrays(
            [rows.column("lang"), rows.column("place"), pa.array(grams, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
            ["lang", "place", "grams", "times"],
        )


def learn_languages(
    spark: SparkSession, labelled: DataFrame, texts_per_language: int = 800, per_language: int = 4, most_texts: int = 20_000
) -> Centroids | None:
    """Centroids from ``labelled`` (doc_id, text, lang); None if no text has a letter and a label.

    About ``texts_per_language`` texts of each language, picked by a hash of doc_id and text, are
    fitted; fewer if there are so many languages that they would be more than ``most_texts``. The gram
    counts of these reach the driver, nothing else. So what it holds depends on these numbers only.
    """
    ship_package(spark)
    usable = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    wanted = min(texts_per_language, most_texts / len(sizes))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, wanted / n))])
    place = F.xxhash64("doc_id", "text")
    sample = (
        usable.where(in_share(place, share[F.col("lang")])).select("lang", "text", place.alias("place"))
        .mapInArrow(_sparse, "lang string, place long, grams array<long>, times array<long>")
        .where("grams is not null").toArrow().sort_by([("lang", "ascending"), ("place", "ascending")]).combine_chunks()
    )
    if not sample.num_rows:
        return None
    languages = np.array(sample["lang"].to_pylist(), object)
    counts = GramCounts(*(sample[c].chunk(0) for c in ("grams", "times")))
    del sample
    return fit_centroids(counts, languages, per_language)


def _predict(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: Centroids | None = model.value
    for batch, texts in text_slices(batches, "text", 8 << 20):
        for start in range(0, len(texts), 256):
            part = [gram_counts(t) for t in texts[start : start + 256]]
            lang, score, rejected = ["und"] * len(part), np.zeros(len(part)), np.ones(len(part), bool)
            rows = [i for i, c in enumerate(part) if c is not None]
            if rows and known is not None:
                names, score[rows], rejected[rows] = known.predict(np.stack([part[i] for i in rows]))
                for i, name in zip(rows, names):
                    lang[i] = name
            yield batch.slice(start, len(part)).drop_columns("text").append_column(
                "lang_pred", pa.array(lang, pa.string())
            ).append_column("score", pa.array(score)).append_column("rejected", pa.array(rejected))


def identify_languages(spark: SparkSession, documents: DataFrame, model: Centroids | None) -> DataFrame:
    """``documents`` (doc_id, text) as (doc_id, lang_pred, score, rejected), one row for each.

    ``score`` is the cosine with the nearest centroid, from 0 to 1. A text that is null or has
    no letters, or any text without a model, is ``und``, with score 0 and rejected. Repeated
    rows each get their row. Other columns are ignored.
    """
    ship_package(spark)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        partial(_predict, spark.sparkContext.broadcast(model)),
        with_id(rows, "lang_pred string, score double, rejected boolean"),
    )


def fold(column: str, n_folds: int) -> Column:
    """A row's fold, the same wherever and whenever it is computed."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(n_folds))
