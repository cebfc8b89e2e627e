"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is cut into overlapping windows of words, and every window is scored. Each word
enters by two inputs: what labelled texts say about the word itself, and what they say
about its runs of characters, so that an unseen form of an insult still counts. Two gated
recurrent layers read the window in both directions, attention weighs the words, and a
logistic unit scores the pooled state. A text's score is that of its worst window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.llm.texts import ASCII_WORDS, in_share, text_slices, with_id
from tabldot.session import ship_package

WINDOW, STRIDE = 32, 16
HIDDEN, INPUTS = 8, 3
BUCKETS = 1 << 18
#: Weight of the prior in the evidence of a word, in texts.
PRIOR = 4.0

Network = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def split_words(text: bytes) -> list[bytes]:
    """Lower-case words; every window model input starts here."""
    return text.decode("utf-8", "replace").lower().encode().translate(ASCII_WORDS).split()


def character_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' 4-byte runs, blanks around included, and where each word's begin."""
    data = np.frombuffer(b" " + b"  ".join(words) + b"    ", np.uint8).astype(np.uint32)
    runs = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 2) - lengths - 2
    own = np.ones(len(runs), bool)
    # The two runs that begin behind a word's last character but one belong to no word.
    own[np.concatenate([starts + lengths, starts + lengths + 1])] = False
    own[int((lengths + 2).sum()) :] = False
    return (runs * np.uint32(2654435761) >> np.uint32(14))[own], np.cumsum(lengths) - lengths


def word_buckets(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) & (BUCKETS - 1)


@dataclass
class Evidence:
    """Labelled texts that hold each bucket of words or character runs, by label."""

    toxic: np.ndarray
    clean: np.ndarray
    share: float  # of toxic texts

    def of(self, buckets: np.ndarray, label: int | None = None) -> np.ndarray:
        """Log-odds of a text with the bucket. ``label``: leave out one text that has it."""
        toxic = self.toxic[buckets] - (label == 1)
        clean = self.clean[buckets] - (label == 0)
        prior = np.log(self.share / (1 - self.share))
        odds = (toxic + PRIOR * self.share) / (clean + PRIOR * (1 - self.share))
        return (np.log(odds) - prior).astype(np.float32)


@dataclass
class ToxicityModel:
    words: Evidence
    runs: Evidence
    network: Network

    def inputs(self, words: list[bytes], label: int | None = None) -> np.ndarray:
        """Three inputs for each word: its own evidence, and the most and the mean of its runs."""
        runs, starts = character_runs(words)
        evidence = self.runs.of(runs, label)
        mean = np.add.reduceat(evidence, starts) / np.diff(np.append(starts, len(runs)))
        return np.stack([self.words.of(word_buckets(words), label), np.maximum.reduceat(evidence, starts), mean], 1) / 2


def window_starts(n_words: int) -> np.ndarray:
    """Starts of the overlapping windows that cover the words; one window if there are none."""
    return np.arange(0, max(1, n_words - WINDOW + STRIDE), STRIDE)


def _layer(x: np.ndarray, net: Network, side: str) -> tuple[np.ndarray, list]:
    """Gated recurrent layer over x (steps, windows, inputs): states, and what training needs."""
    w, u, b = net["w" + side], net["u" + side], net["b" + side]
    given = x @ w + b
    h, states, kept = np.zeros((x.shape[1], HIDDEN), np.float32), [], []
    for step in given:
        own = h @ u
        gates = sigmoid(step[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(step[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        kept.append((h, own, update, reset, new))
        h = new + update * (h - new)
        states.append(h)
    return np.stack(states), kept


def _layer_gradient(x: np.ndarray, kept: list, d_states: np.ndarray, net: Network, side: str) -> Network:
    u, d_h, d_given, d_u = net["u" + side], 0, np.empty((*x.shape[:2], 3 * HIDDEN), np.float32), 0
    for step in reversed(range(len(kept))):
        h, own, update, reset, new = kept[step]
        d_h = d_h + d_states[step]
        d_new = d_h * (1 - update) * (1 - new**2)
        d_update = d_h * (h - new) * update * (1 - update)
        d_reset = d_new * own[:, 2 * HIDDEN :] * reset * (1 - reset)
        d_given[step] = np.concatenate([d_update, d_reset, d_new], 1)
        d_own = np.concatenate([d_update, d_reset, d_new * reset], 1)
        d_u = d_u + h.T @ d_own
        d_h = d_h * update + d_own @ u.T
    return {"w" + side: np.einsum("tbi,tbg->ig", x, d_given), "u" + side: d_u, "b" + side: d_given.sum((0, 1))}


def score_windows(x: np.ndarray, net: Network) -> np.ndarray:
    """Logit of each window; x is (steps, windows, inputs)."""
    parts = [_forward(x[:, k : k + 4096], net)[0] for k in range(0, x.shape[1], 4096)]
    return np.concatenate(parts)


def _forward(x: np.ndarray, net: Network) -> tuple[np.ndarray, tuple]:
    ahead, kept_ahead = _layer(x, net, "_ahead")
    back, kept_back = _layer(x[::-1], net, "_back")
    states = np.concatenate([ahead, back[::-1]], 2)
    weight = states @ net["attention"]
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    return pooled @ net["out"] + net["bias"], (kept_ahead, kept_back, states, weight, pooled)


def gradient(x: np.ndarray, labels: np.ndarray, net: Network) -> Network:
    """Gradient of the mean logistic loss over the windows."""
    logit, (kept_ahead, kept_back, states, weight, pooled) = _forward(x, net)
    d_logit = ((sigmoid(logit) - labels) / len(labels)).astype(np.float32)
    d_pooled = d_logit[:, None] * net["out"]
    d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
    d_score = weight * (d_weight - (weight * d_weight).sum(0))
    d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * net["attention"]
    return {
        "out": pooled.T @ d_logit,
        "bias": d_logit.sum(keepdims=True),
        "attention": np.einsum("tb,tbh->h", d_score, states),
        **_layer_gradient(x, kept_ahead, d_states[:, :, :HIDDEN], net, "_ahead"),
        **_layer_gradient(x[::-1], kept_back, d_states[::-1, :, HIDDEN:], net, "_back"),
    }


def new_network(seed: int) -> Network:
    draw = np.random.default_rng(seed)
    net = {"attention": draw.normal(0, 0.3, 2 * HIDDEN), "out": draw.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
    for side in ("_ahead", "_back"):
        net |= {
            "w" + side: draw.normal(0, 0.5, (INPUTS, 3 * HIDDEN)),
            "u" + side: draw.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)),
            "b" + side: np.zeros(3 * HIDDEN),
        }
    return {k: v.astype(np.float32) for k, v in net.items()}


def _windows(inputs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' windows as (steps, windows, inputs), and the number of each text's first."""
    starts = [window_starts(len(x)) for x in inputs]
    firsts = np.cumsum([0, *map(len, starts)])[:-1]
    rows = np.concatenate([np.zeros((0, INPUTS), np.float32), *inputs, np.zeros((1, INPUTS), np.float32)])
    offsets = np.cumsum([0, *map(len, inputs)])
    begin = np.concatenate([s + o for s, o in zip(starts, offsets)])
    end = np.concatenate([np.full(len(s), o) for s, o in zip(starts, offsets[1:])])
    at = begin + np.arange(WINDOW)[:, None]
    return rows[np.where(at < end, at, len(rows) - 1)], firsts


def _count(texts: list[np.ndarray], labels: np.ndarray) -> Evidence:
    counts = np.zeros((2, BUCKETS), np.float32)
    for buckets, label in zip(texts, labels):
        counts[label, np.unique(buckets)] += 1
    return Evidence(counts[1], counts[0], float(np.clip(labels.mean(), 0.01, 0.99)))


def _calibrate(net: Network, logits: np.ndarray, labels: np.ndarray, share: float) -> None:
    """Scale the network's output so that scores are probabilities where ``share`` of the texts is toxic."""
    weights = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    x, fitted = np.stack([logits, np.ones(len(logits))], 1), np.array([1.0, 0.0])
    for _ in range(25):
        p = sigmoid(x @ fitted)
        slope = x.T @ (weights * (p - labels)) + 0.1 * (fitted - [1, 0])
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        fitted = fitted - np.clip(np.linalg.solve(bend, slope), -1, 1)
    net["out"] *= np.float32(fitted[0])
    net["bias"] = (net["bias"] * fitted[0] + fitted[1]).astype(np.float32)


def fit_toxicity(
    texts: list[bytes], labels: np.ndarray, share: float | None = None, steps: int = 300, seed: int = 7
) -> ToxicityModel:
    """Train on labelled texts. Each text teaches by its worst window, chosen anew as training goes on.

    ``share`` of the texts to be scored is toxic, by default as many as of ``texts``.
    A text's own label is left out of the evidence of its words, or rare words would tell it.
    """
    words = [split_words(t) for t in texts]
    model = ToxicityModel(
        _count([word_buckets(w) for w in words], labels),
        _count([character_runs(w)[0] if w else np.empty(0, np.int64) for w in words], labels),
        new_network(seed),
    )
    inputs = [model.inputs(w, int(y)) if w else np.zeros((0, INPUTS), np.float32) for w, y in zip(words, labels)]
    x, firsts = _windows(inputs)
    owner = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, x.shape[1])))
    score, draw, net = x.sum((0, 2)), np.random.default_rng(seed), model.network
    mean, square = {k: 0 * v for k, v in net.items()}, {k: 0 * v for k, v in net.items()}
    groups = [np.flatnonzero(labels == y) for y in (0, 1) if (labels == y).any()]
    for step in range(steps):
        if step % (steps // 5) == 0:
            if step:
                score = score_windows(x, net)
            order = np.lexsort((score, owner))
            worst = order[np.append(firsts[1:], len(order)) - 1]
        rows = np.concatenate([draw.choice(g, 128) for g in groups])
        for name, slope in gradient(x[:, worst[rows]], labels[rows], net).items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            fair = np.sqrt(square[name] / (1 - 0.99 ** (step + 1))) + 1e-6
            net[name] -= (0.02 * mean[name] / (1 - 0.9 ** (step + 1)) / fair).astype(np.float32)
    worst_logits = np.maximum.reduceat(score_windows(x, net), firsts)
    _calibrate(net, worst_logits, labels, float(labels.mean()) if share is None else share)
    return model


def learn_toxicity(
    spark: SparkSession, documents: DataFrame, labels: DataFrame, texts_per_label: int = 2500, longest: int = 20_000
) -> ToxicityModel | None:
    """A model from ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks; None without both labels.

    About ``texts_per_label`` documents of each label are picked by a hash before any text is
    read; those of at most ``longest`` bytes are trained on at the Spark driver. Both bound what
    it holds. Documents that share a doc_id teach by one text.
    """
    usable = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("toxic") == 1, min(1.0, texts_per_label / sizes[1])).otherwise(min(1.0, texts_per_label / sizes[0]))
    picked = usable.where(in_share(F.xxhash64("doc_id"), share))
    short = documents.where(F.octet_length("text") <= longest).select("doc_id", "text")
    texts = short.join(F.broadcast(picked), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    sample = texts.orderBy(F.xxhash64("text"), "text", "toxic").collect()
    marks = np.array([r["toxic"] for r in sample], np.int64)
    if not 0 < marks.sum() < len(marks):
        return None
    return fit_toxicity([r["text"].encode() for r in sample], marks, sizes[1] / (sizes[0] + sizes[1]))


def _score(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: ToxicityModel | None = model.value
    for rows, texts in text_slices(batches, "text", 2 << 20):
        scores, n_windows = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        words = [split_words(t) for t in texts]
        full = [i for i, w in enumerate(words) if w]
        if known is not None and full:
            # A word's inputs don't depend on its place: each distinct word is looked up once.
            numbers: dict[bytes, int] = {}
            places = [np.array([numbers.setdefault(w, len(numbers)) for w in words[i]]) for i in full]
            table = known.inputs(list(numbers))
            x, firsts = _windows([table[p] for p in places])
            logits = score_windows(x, known.network)
            scores[full] = sigmoid(np.maximum.reduceat(logits, firsts))
            n_windows[full] = np.diff(np.append(firsts, len(logits)))
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores), pa.array(n_windows)], ["doc_id", "score", "n_windows"])


def score_toxicity(spark: SparkSession, documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score, n_windows) for every row of ``documents`` (doc_id, text).

    ``score`` is from 0 to 1, higher for a text likelier to be labelled toxic. A text that is
    null or has no words scores 0 and has no windows, as does any text without a model.
    Repeated rows each get their row. Other columns are ignored.
    """
    ship_package(spark)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        partial(_score, spark.sparkContext.broadcast(model)), with_id(rows, "score double, n_windows long")
    )
