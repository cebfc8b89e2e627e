"""Line quality, repeated runs of lines and sharding against plain versions."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from tabldot.llm.line_quality import frequent_lines, rate_documents, remove_frequent_lines
from tabldot.llm.line_runs import remove_repeated_lines
from tabldot.llm.shards import communication_matrix, draw_around_mode, shuffle_into_shards
from tests.llm.brute_force import odd_texts, quality, without_repeats

SCHEMA = "doc_id long, text string, source string, line int, key string, hash string"


def _documents(spark, texts, source=lambda i: None if i % 5 == 0 else f"host{i % 2}"):
    """Texts with further columns that carry names the operators use inside."""
    return spark.createDataFrame([(i, t, source(i), i, "k", "h") for i, t in enumerate(texts)], SCHEMA)


def test_quality_counts(spark):
    texts = odd_texts()
    rows = {r["doc_id"]: r for r in rate_documents(_documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == quality(text), i
        assert r["base_failed"] == (r["n_words"] < 10 or 5 * r["n_repeat_words"] > r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_lines_frequent_on_one_host(spark):
    own = lambda i: f"text number {i} says its own thing in more than ten words, plainly {i * 7}"
    texts = [f"Home | About\n{own(i)}" for i in range(12)] + ["HOME |  about \nshort note " * 6, None]
    documents = _documents(spark, texts, lambda i: "a" if i != 3 else "b")
    limits = {"least_texts": 5, "share": 0.01}
    assert frequent_lines(documents, **limits).count() == 11 + 1
    rows = {r["doc_id"]: r for r in rate_documents(documents, **limits).collect()}
    assert rows[0]["n_frequent_lines"] == 1 and rows[0]["frequent_chars"] == 10 and rows[0]["kept"]
    assert rows[3]["n_frequent_lines"] == 0
    cleaned = remove_frequent_lines(documents, **limits)
    assert cleaned.columns == documents.columns
    left = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert left[0] == own(0) and left[3] == texts[3] and left[13] is None


def test_depleted_documents_are_rejected(spark):
    notice = "this notice of many words stands on every single page of the whole site today"
    texts = [f"{notice}\npage {i}" for i in range(10)]
    rows = rate_documents(_documents(spark, texts, lambda i: "a"), least_texts=5).collect()
    assert not any(r["kept"] or r["base_failed"] for r in rows)


@pytest.mark.parametrize("least_words", [1, 12, 50])
def test_repeated_runs(spark, least_words):
    texts = odd_texts()
    texts.pop()  # all pairs of its lines would take too long
    deleted = without_repeats(texts, least_words)
    rows = {r["doc_id"]: r for r in remove_repeated_lines(spark, _documents(spark, texts), least_words).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        left = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in deleted[i])
        assert (rows[i]["text"], rows[i]["n_deleted"]) == (left, len(deleted[i])), i


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(60))
    documents = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    left = Counter((r["doc_id"], r["text"]) for r in remove_repeated_lines(spark, documents).collect())
    assert sum(left.values()) == 4 and sum(n for (_, t), n in left.items() if t) in (1, 2)
    empty = _documents(spark, [])
    assert remove_repeated_lines(spark, empty).count() == 0
    assert rate_documents(empty).count() == 0
    assert shuffle_into_shards(spark, empty).count() == 0


def test_shards_are_exact_and_gapless(spark):
    texts = odd_texts() * 300
    rows = shuffle_into_shards(spark, _documents(spark, texts), 16).collect()
    assert len(rows) == len(texts) and len({r["doc_id"] for r in rows}) == len(texts)
    sizes = Counter(r["shard"] for r in rows)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))
    for r in rows[:200]:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
    # Neighbours in the input are no neighbours in the output.
    place = np.array([r["shard"] * 10_000 + r["slot"] for r in sorted(rows, key=lambda r: r["doc_id"])])
    assert abs(np.corrcoef(np.arange(len(place)), place)[0, 1]) < 0.05


def test_communication_matrix_follows_the_full_shuffle():
    blocks = [5, 0, 40, 17]
    drawn = np.stack([communication_matrix(blocks, 3, seed) for seed in range(2000)])
    assert (drawn.sum(2) == blocks).all()
    assert (np.ptp(drawn.sum(1), axis=1) <= 1).all()
    assert abs(drawn.mean(0) - np.array(blocks)[:, None] / 3).max() < 0.25
    # The variance of a hypergeometric count, not that of independent draws.
    n, share = sum(blocks), 1 / 3
    assert drawn[:, 2, 0].var() == pytest.approx(40 * share * (1 - share) * (n - 40) / (n - 1), rel=0.15)


@pytest.mark.parametrize("good, bad, size", [(30, 50, 20), (5, 3, 7), (1, 1000, 900), (4000, 60_000, 5000)])
def test_draws_of_large_urns_follow_the_same_law(good, bad, size):
    own, other = np.random.default_rng(1), np.random.default_rng(2)
    drawn = np.array([draw_around_mode(own, good, bad, size) for _ in range(20_000)])
    expected = other.hypergeometric(good, bad, size, 200_000)
    assert drawn.min() >= max(0, size - bad) and drawn.max() <= min(good, size)
    for value in np.quantile(expected, [0.05, 0.3, 0.5, 0.7, 0.95]):
        assert (drawn <= value).mean() == pytest.approx((expected <= value).mean(), abs=0.015)


def test_urns_beyond_a_billion():
    blocks = [3 * 10**9, 0, 10**10 + 1, 5]
    counts = communication_matrix(blocks, 16, 3)
    assert counts.sum(1).tolist() == blocks and np.ptp(counts.sum(0)) <= 1 and counts.min() >= 0
