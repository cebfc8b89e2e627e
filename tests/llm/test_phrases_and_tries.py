"""Collocations and the conversation trie against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tabldot.llm import collocations, conversation_trie
from tests.llm import brute_force


def _texts(draw: random.Random) -> list[tuple[str | None, str | None]]:
    """Made-up texts with phrases that come again and again, and odd ones."""
    words = ["Red", "blue", "çé", "\x00", "a|b", "of", "the", "中", "xÀ"]
    fixed = ["of the red", "the red blue blue blue", "of of of of of of of", "a|b\tçé"]
    line = lambda: draw.choice(" .,\n") .join(draw.choice([*words, *fixed]) for _ in range(draw.randint(0, 12)))
    rows = [(line(), draw.choice(["en", "de", None, "und"])) for _ in range(400)]
    return [*rows, (None, "en"), ("", None), (" . ", "de"), ("lonely", "one text"), *[("the same text, again", "en")] * 30]


@pytest.mark.parametrize("options", [{}, {"absorbed_percent": 60, "most_words": 3}, {"least": 5, "per_language": 7}])
def test_collocations(spark, monkeypatch, options):
    rows = _texts(random.Random(1))
    monkeypatch.setattr(collocations, "BYTES_PER_PART", 1000)
    documents = spark.createDataFrame([(*r, "p", 1, 2) for r in rows], "text string, lang string, phrase string, n int, shard int").repartition(3)
    settings = {"least": 12} | options
    found = collocations.collocations(spark, documents, shard_bytes=2000, **settings).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force.collocations(rows, **settings))
    assert found


def test_collocations_of_no_texts(spark):
    assert collocations.collocations(spark, spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations.collocations(spark, spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    text = " ".join(f"word{i} and, more" for i in range(200)).encode()
    whole = collocations.Shard()
    whole.add(text, b"en")
    monkeypatch.setattr(collocations, "CHUNK", 7)
    cut = collocations.Shard()
    cut.add(text, b"en")
    assert cut.names == whole.names and np.concatenate(cut.parts).tolist() == np.concatenate(whole.parts).tolist()


def _conversations(draw: random.Random) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations that share beginnings of many lengths."""
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["yes", "no", "é", ""]))
    found: dict[int, list[tuple[str, str]]] = {}
    for i in draw.sample(range(20_000), 250):
        start = draw.choice([[], *found.values()])
        found[i] = [*start[: draw.randint(0, 14)], *[turn() for _ in range(draw.randint(0, 5))]]
    same = [turn() for _ in range(9)]
    return found | {20_000 + i: same for i in range(60)} | {30_000: [turn() for _ in range(300)]}


@pytest.mark.parametrize("turns_at_once, block_turns", [(4096, 4), (5, 1), (7, 3)])
def test_conversation_trie(spark, monkeypatch, turns_at_once, block_turns):
    monkeypatch.setattr(conversation_trie, "TURNS_AT_ONCE", turns_at_once)
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 100)
    own = _conversations(random.Random(2))
    rows = [(c, t or None, role or None, text or None, 0, 0) for c, turns in own.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs nowhere", 0, 0))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int, p int")
    everyone = spark.createDataFrame([(c,) for c in [*own, 1, None] if c != 2], "conv_id long")
    own.setdefault(1, [])
    found = conversation_trie.conversation_trie(spark, turns, everyone, block_turns).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, brute_force.trie(own)))


def test_repeated_turns_and_no_conversations(spark):
    # Chat turns made up for the test.
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 1, "user", "a"), (1, 1, "user", "a"), (1, 1, "user", "b"), (2, 1, "user", "b"), (2, 1, "user", "a"), (2, 1, "user", "a")]
    found = conversation_trie.conversation_trie(spark, spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in found) == [(0, 2), (1, 2), (2, 2), (3, 2)]
    assert conversation_trie.conversation_trie(spark, spark.createDataFrame([], schema)).count() == 0
