"""The operators that read texts in Python tasks, against plain versions, round trips and held-out rows."""

from __future__ import annotations

import json
import random
import time
import tracemalloc

import numpy as np
import pytest
import tiktoken

from tabldot.llm import byte_pairs, decontaminate, languages, near_duplicates, pseudonyms, toxicity
from tabldot.llm.components import connected_components
from tabldot.llm.tool_calls import link_tool_calls, problems
from tests.llm import brute_force

SCHEMA = "doc_id long, text string, ids string, spans string, bits string, component int"


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "i", "s", "b", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(byte_pairs.multilingual_ranks())


@pytest.fixture(scope="module")
def table(ranks):
    return byte_pairs.TokenTable(ranks)


def _library(ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_public_library(spark, ranks):
    texts = [*brute_force.odd_texts(), "a  b \n c d\x1ce\x85f", "it's  we'll\t\t", "a" * 5000, "🙂é́" * 50]
    shared = byte_pairs.token_table(spark, byte_pairs.multilingual_ranks())
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(_documents(spark, texts), shared), shared).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == _library(ranks).encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_random_texts_encode_alike(ranks, table):
    draw, library, encoder = random.Random(3), _library(ranks), byte_pairs.TextEncoder(table)
    parts = [" ", "\n", "\t", "\x1f", "\xa0", " ", " a", "b", "the", "ing", "é", "Ж", "中", "1", "²", "'s", "'", "!", "🙂", "\x00"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode_ordinary(text), repr(text)


def test_forgotten_results_are_made_again(ranks, table, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT_RESULTS", 3)
    encoder, library = byte_pairs.TextEncoder(table), _library(ranks)
    texts = ["one two, three  four's 5", "two two one, six seven\n eight", "one two, three  four's 5", " , , ", "nine ten one"]
    for text in texts * 2:
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text)
        assert len(encoder) + len(encoder.older) <= 8


def test_appends_and_edits_give_the_same_tokens(table):
    draw = random.Random(4)
    text = b"internationalisation of the unbelievable counterrevolutionaries" * 6
    encoding = byte_pairs.PrefixEncoding(table, text)
    for _ in range(40):
        start = draw.randint(0, len(text))
        stop = min(len(text), start + draw.randint(0, 9))
        new = bytes(draw.choices(b"aeinorst ", k=draw.randint(0, 6)))
        text = text[:start] + new + text[stop:]
        encoding.replace(start, stop, new)
        text += b"ing"
        encoding.append(b"ing")
        again = byte_pairs.PrefixEncoding(table, text)
        assert encoding.last == again.last and encoding.tokens() == again.tokens()


def test_passages(spark):
    texts = brute_force.odd_texts()
    long_text = texts[-1].split()
    items = {
        "2": " ".join(long_text[100:125]),
        "10": "One",
        "x": " ".join(texts[25].split()[3:40]),
        "none": None,
        "blank": " .,; ",
        "apart": "words that no text holds at all in any place whatever it may be",
    }
    benchmark = spark.createDataFrame([*items.items(), (None, "two words")], "item_id string, text string")
    for options in ({}, {"shard_bytes": 300}, {"block_bytes": 100}):
        found = decontaminate.find_passages(spark, _documents(spark, texts), benchmark, **options).collect()
        assert len(found) == len(texts)
        for r in found:
            n_words, hit, ids = brute_force.passages(texts[r["doc_id"]], items | {"": "two words"})
            words = {w for s in r["spans"] for w in range(s["start"], s["stop"])}
            assert (r["n_words"], words, r["items"]) == (n_words, hit, [i for i in ids if i]), (options, r["doc_id"])
    cut = {r["doc_id"]: r for r in decontaminate.find_passages(spark, _documents(spark, texts), benchmark, cut=True).collect()}
    assert cut[3]["text"] == "" and cut[0]["text"] is None and items["2"] not in cut[len(texts) - 1]["text"]
    assert decontaminate.find_passages(spark, _documents(spark, texts), benchmark.limit(0)).where("size(spans) > 0").count() == 0
    assert decontaminate.find_passages(spark, _documents(spark, []), benchmark).count() == 0


def test_suffixes_are_sorted():
    draw = np.random.default_rng(1)
    for _ in range(30):
        words = np.append(draw.integers(0, 4, 60) * (draw.random(60) < 0.9), 0)
        order = decontaminate.suffix_order(words)
        ends = np.flatnonzero(words == 0)
        suffix = lambda i: [*words[i : (e := ends[ends >= i][0])], -1e9 + e]
        assert order.tolist() == sorted(np.flatnonzero(words).tolist(), key=suffix)


def test_near_duplicates(spark):
    draw = random.Random(6)
    base = [f"w{draw.randint(0, 99999)}" for _ in range(400)]
    texts = brute_force.odd_texts()
    for _ in range(60):
        new = base.copy()
        for _ in range(draw.randint(0, 12)):
            new[draw.randrange(len(new))] = "other"
        texts.append(" ".join(new))
    prints = [brute_force.fingerprint(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    least = brute_force.components(links, list(range(len(texts))))
    rows = near_duplicates.near_duplicates(spark, _documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["bits"] % 2**64, r["component_id"]) for r in rows} == {i: (prints[i], least[i]) for i in least}
    assert len(rows) == len(texts) and near_duplicates.near_duplicates(spark, _documents(spark, [])).count() == 0


def test_index_finds_all_links():
    draw = random.Random(7)
    centres = [draw.getrandbits(64) for _ in range(6)]
    own = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 7))) for c in centres for _ in range(150)}

    def rank(x):
        for shift in (1, 2, 4, 8, 16, 32):
            x ^= x >> shift
        return x

    for max_distance in (0, 1, 3):
        bits = sorted(own, key=rank)
        labels = near_duplicates.near_groups(np.array(bits, np.uint64), max_distance)
        same = [(a, b) for a in range(len(bits)) for b in range(a) if (bits[a] ^ bits[b]).bit_count() <= max_distance]
        # Links within a first block must be found; others may only come from the order.
        least = brute_force.components([p for p in same if bits[p[0]] >> 48 == bits[p[1]] >> 48], list(range(len(bits))))
        whole = brute_force.components(same, list(range(len(bits))))
        for a in range(len(bits)):
            assert labels[a] == labels[least[a]]
        assert len(set(labels)) >= len(set(whole.values()))


def test_comparing_a_large_group_takes_little_memory():
    bits = np.unique(np.random.default_rng(9).integers(0, 1 << 48, 16_000, np.uint64))
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    tracemalloc.start()
    near_duplicates.near_groups(bits[np.argsort(rank)], 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6


def test_large_groups_are_dealt_out_again(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 100)
    draw = random.Random(10)
    # All share their first 16 bits, and most share many more.
    own = sorted({sum(1 << b for b in draw.sample(range(48), draw.randint(2, 7))) for _ in range(1500)})
    distinct = spark.createDataFrame([(x,) for x in own], "bits long")
    sizes = near_duplicates.deal_out(spark, distinct).groupBy("shared", "way", "prefix").count()
    assert sizes.agg({"count": "max"}).first()[0] <= 100
    place = {x: i for i, x in enumerate(own)}
    found = [(place[r["a"]], place[r["b"]]) for r in near_duplicates.near_links(spark, distinct, 3).collect()]
    near = [(a, b) for a in range(len(own)) for b in range(a) if (own[a] ^ own[b]).bit_count() <= 3]
    nodes = list(range(len(own)))
    assert brute_force.components(found, nodes) == brute_force.components(near, nodes)


def test_components(spark):
    draw = random.Random(8)
    links = [(draw.randint(0, 300), draw.randint(0, 300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(60)]
    links += [(2000, 2001 + i) for i in range(200)] + [(5, 5)]
    rows = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(spark, rows).collect()}
    least = brute_force.components(links, sorted({n for link in links for n in link}))
    assert found == {n: c for n, c in least.items() if n in found}
    assert all(n in found for a, b in links if a != b for n in (a, b))


def test_languages_of_held_out_texts(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("fold", languages.fold("doc_id", 3))
    model = languages.learn_languages(spark, documents.where("fold != 1"))
    found = languages.identify_languages(spark, documents.where("fold = 1"), model)
    joined = found.join(documents.select("doc_id", "lang"), "doc_id")
    assert joined.where("lang = lang_pred").count() >= 0.97 * joined.count()
    assert found.where("rejected").count() <= 0.01 * found.count()
    odd = languages.identify_languages(spark, _documents(spark, [None, "", "12 -- 7", "und"]), model).orderBy("doc_id").collect()
    assert [(r["lang_pred"], r["score"], r["rejected"]) for r in odd[:3]] == [("und", 0.0, True)] * 3
    assert odd[3]["lang_pred"] != "und"
    assert languages.learn_languages(spark, documents.limit(0)) is None
    assert languages.identify_languages(spark, _documents(spark, ["text"]), None).first()["lang_pred"] == "und"


def test_a_text_unlike_all_languages_is_rejected():
    draw = random.Random(9)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(80)).encode()
    counts = np.stack([languages.gram_counts(text(s)) for s in ["abcdef", "ghijkl"] * 40])
    model = languages.fit_centroids(counts, np.array(["one", "two"] * 40, object))
    names, _, rejected = model.predict(np.stack([languages.gram_counts(text(s)) for s in ("abcdef", "ghijkl", "uvwxyz")]))
    assert names[:2].tolist() == ["one", "two"] and rejected.tolist() == [False, False, True]


def test_an_odd_labelled_text_is_rejected_itself():
    draw = random.Random(11)
    words = ["".join(draw.choices("aeinrst", k=draw.randint(2, 6))) for _ in range(80)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(200)]
    # Made up for the test: letters that no other text has, under the same label.
    texts.insert(77, " ".join("".join(draw.choices("qxzwvkj", k=5)) for _ in range(50)))
    counts = np.stack([languages.gram_counts(t.encode()) for t in texts])
    rejected = languages.fit_centroids(counts, np.array(["a"] * len(texts), object), 1).predict(counts)[2]
    assert np.flatnonzero(rejected).tolist() == [77]


def test_toxicity_of_held_out_texts(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").withColumn("fold", languages.fold("doc_id", 4))
    model = toxicity.learn_toxicity(spark, documents, labels.where("fold != 2"), 400)
    held_out = documents.join(labels.where("fold = 2").select("doc_id", "toxic"), "doc_id")
    found = toxicity.score_toxicity(spark, held_out, model).join(held_out.select("doc_id", "toxic"), "doc_id")
    right = found.where("(score >= 0.3) = (toxic = 1)").count()
    assert right >= 0.97 * found.count()
    odd = toxicity.score_toxicity(spark, _documents(spark, [None, "", "..", "word"]), model).orderBy("doc_id").collect()
    assert [(r["score"], r["n_windows"]) for r in odd[:3]] == [(0.0, 0)] * 3 and odd[3]["n_windows"] == 1
    assert toxicity.learn_toxicity(spark, documents, labels.where("toxic = 0")) is None


def test_toxicity_is_learnt_from_one_text_of_each_labelled_document(spark):
    texts = {0: "you fool", 1: "good soup", 2: None, 3: "x" * 50, 4: "no label"}
    documents = _documents(spark, [texts[i] for i in range(5)])
    documents = documents.union(documents)  # every doc_id twice
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (2, 1), (3, 0), (None, 1), (4, None), (9, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(spark, documents, labels, longest=40)
    taught = {w: (model.words.toxic[b], model.words.clean[b]) for w in ("fool", "soup", "label") for b in toxicity.word_buckets([w.encode()])}
    assert taught == {"fool": (1, 0), "soup": (0, 1), "label": (0, 0)}


def test_gradient_of_the_network():
    draw = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in toxicity.new_network(1).items()}
    x, labels = draw.normal(size=(5, 4, 3)), np.array([0, 1, 1, 0])
    slopes = toxicity.gradient(x, labels, net)

    def loss():
        logits = toxicity.score_windows(x, net)
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    for name, values in net.items():
        at = tuple(draw.integers(0, n) for n in values.shape)
        old = values[at]
        values[at] = old + 1e-4
        above = loss()
        values[at] = old - 1e-4
        slope = (above - loss()) / 2e-4
        values[at] = old
        assert slopes[name][at] == pytest.approx(slope, abs=1e-5)


def test_windows_cover_every_word():
    for n in range(200):
        starts = toxicity.window_starts(n)
        assert set(range(n)) <= {s + k for s in starts for k in range(toxicity.WINDOW)}


KEY = b"a key made up for this test"


def test_permutations():
    for size in (1, 2, 3, 10, 97, 1000):
        moved = [pseudonyms.permute(i, size, KEY, "x") for i in range(size)]
        assert sorted(moved) == list(range(size))
        assert [pseudonyms.permute(i, size, KEY, "x", back=True) for i in moved] == list(range(size))


def test_pseudonyms_keep_their_format(spark):
    # All personal data here is made up for the test.
    texts = [
        "card 4111 1111 1111 1111, again 4111111111111111, no card 4111111111111112",
        "born 1987-02-28 or 28.02.1987 or 02/28/1987, not 1987-02-30; version 4.0.1",
        "from 10.0.0.1 to 999.1.1.1, call +1 (017) 555-0100 or mail ann.b7@mail.example.com",
        None, "", "nothing here",
    ]
    rows = {r["doc_id"]: r for r in pseudonyms.pseudonymise_texts(spark, _documents(spark, texts), KEY).collect()}
    first, second = rows[0]["text"], rows[1]["text"]
    spaced, plain = first[5:24], first[32:48]
    assert spaced.replace(" ", "") == plain != "4111111111111111" and first.endswith("4111111111111112")
    assert pseudonyms.check_digit(plain[:-1]) == plain[-1]
    year, month, day = second[5:15].split("-")
    assert second[19:29] == f"{day}.{month}.{year}" and second[33:43] == f"{month}/{day}/{year}"
    assert second.endswith("not 1987-02-30; version 4.0.1")
    assert not any(x in rows[2]["text"] for x in ("10.0.0.1 ", "555-0100", "ann.b7")) and "999.1.1.1" in rows[2]["text"]
    assert dict(rows[2]["replaced"]) == {"address": 1, "phone": 1, "email": 1}
    assert [rows[i]["text"] for i in (3, 4, 5)] == [None, "", "nothing here"]


@pytest.mark.parametrize(
    "text, value",
    # All personal data here is made up for the test.
    [
        ("12 4550997810720808", "4550997810720808"),
        ("4550997810720808 17", "4550997810720808"),
        ("3-4550997810720808-21 pieces", "4550997810720808"),
        ("1235 4550 9978 1072 0808", "4550 9978 1072 0808"),
        ("call +1 2025550100 123", "+1 2025550100"),
    ],
)
def test_values_beside_other_numbers_are_replaced(text, value):
    alone, _ = pseudonyms.pseudonymise(value, KEY)
    assert alone != value
    new, counts = pseudonyms.pseudonymise(text, KEY)
    assert new == text.replace(value, alone) and sum(counts.values()) == 1


def test_tool_calls(spark):
    # Conversations and tools are made up for the test.
    schema = {
        "type": "object", "required": ["city"], "additionalProperties": False,
        "properties": {"city": {"type": "string"}, "days": {"type": "integer", "minimum": 1}},
    }
    calls = [
        ("c", 5, "3", "2", "weather", '{"days": 2, "city": "Bern"}'),
        ("c", 1, "1", None, "weather", '{"city": 7}'),
        ("c", 3, "2", "1", "weather", '{"city": "Ulm", "days": 0, "x": 1}'),
        ("c", 3, "2", "1", "weather", '{"city": "Ulm", "days": 0, "x": 1}'),
        ("c", 6, "4", "5", "weather", "{"), ("c", 7, "5", "4", "other", "{}"),
        ("d", 1, "1", "gone", "weather", "{}"), ("d", 2, "1", None, "weather", "{}"),
        ("d", 3, None, None, "weather", '{"city": "Ulm"}'), (None, 1, "1", None, None, None),
    ]
    chain = [("long", i, str(i), str(i - 1), "weather", '{"city": "Ulm"}') for i in range(100)]
    results = [("c", 6, "3", "sun"), ("c", 2, "1", "rain"), ("c", 9, "9", "late"), ("c", 6, "3", "sun")]
    found = link_tool_calls(
        spark,
        spark.createDataFrame(calls + chain, "conv_id string, turn int, call_id string, after_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id string, turn int, call_id string, content string"),
        spark.createDataFrame([("weather", json.dumps(schema))], "name string, parameters string"),
    ).collect()
    rows = {(r["conv_id"], r["call_id"]): r for r in found}
    assert len(found) == len(rows) == 5 + 1 + 2 + 1 + 100
    assert rows["c", "3"]["json"] == '{"arguments":{"city":"Bern","days":2},"id":"3","name":"weather","result":"sun"}'
    assert rows["c", "3"]["step"] == 2 and rows["c", "3"]["problems"] == []
    assert rows["c", "1"]["problems"] == ["$.city: not of type string"]
    assert rows["c", "2"]["problems"] == ["no result", "$.days: out of range", "$.x: unknown"]
    assert rows["c", "4"]["step"] is None and "arguments are not JSON" in rows["c", "4"]["problems"]
    assert rows["c", "5"]["problems"] == ["no result", "waits for itself", "unknown tool"]
    assert rows["c", "9"]["problems"] == ["no call"]
    assert "different calls share the id" in rows["d", "1"]["problems"] and rows["d", "1"]["step"] == 0
    assert [rows["long", str(i)]["step"] for i in range(100)] == list(range(100))


def test_no_part_of_a_long_secret_stays():
    # A secret made up for the test.
    secret = "".join(random.Random(12).choices("0123456789abcdef", k=512))
    new, _ = pseudonyms.pseudonymise(f"key {secret}.", KEY)
    assert len(new) == 517 and new == pseudonyms.pseudonymise(f"key {secret}.", KEY)[0]
    assert not any(secret[i : i + 12] in new for i in range(501))


def test_long_runs_of_letters_take_little_time():
    start = time.process_time()
    text = "a" * 1_000_000 + " ann@mail.example.com " + "f" * 300_000
    assert "ann@" not in pseudonyms.pseudonymise(text, KEY)[0]
    assert time.process_time() - start < 10


@pytest.mark.parametrize(
    "value, schema, found",
    [
        (None, {"type": ["string", "null"]}, []),
        (3, {"type": ["string", "null"]}, ["$: not of type string or null"]),
        ({"a": 1, "b": 2}, {"properties": {"a": True, "b": False}}, ["$.b: not allowed"]),
        (2.0, {"type": "integer", "exclusiveMinimum": 2}, ["$: out of range"]),
        (True, {"enum": [1]}, ["$: not one of the values allowed"]),
        ("abc", {"maxLength": 2, "pattern": "^b", "const": "abc"}, ["$: too long", "$: does not fit the pattern"]),
        ([1, "x"], {"items": {"anyOf": [{"type": "integer"}, {"const": "y"}]}, "maxItems": 1}, ["$[1]: fits none of the options", "$: too many items"]),
        (1, {"oneOf": [{"minimum": 0}, {"maximum": 5}], "not": {"type": "null"}}, ["$: does not fit exactly one option"]),
        ({"x": 1}, {"additionalProperties": {"type": "string"}}, ["$.x: not of type string"]),
        (1, {"multipleOf": 2, "minimum": "a", "title": "t"}, ["$: the schema's minimum is not valid", "$: schema keyword multipleOf is not supported"]),
        ("a", {"pattern": "("}, ["$: the schema's pattern is not valid"]),
        (1, {"type": "whole"}, ["$: the schema's type is not valid"]),
    ],
)
def test_schema_rules(value, schema, found):
    assert problems(value, schema) == found


def test_tool_calls_with_odd_arguments(spark):
    # Arguments made up for the test; none may end the job.
    texts = ['{"a": "\\ud83d"}', "NaN", "[1e999]", "[" * 100_000, "[" * 600 + "]" * 600, '{"\\udc00": 1}', "", None]
    calls = spark.createDataFrame([("c", i, str(i), None, "t", t) for i, t in enumerate(texts)], "conv_id string, turn int, call_id string, after_id string, name string, arguments string")
    tools = spark.createDataFrame([("t", '{"additionalProperties": false, "properties": {"a": {}}}')], "name string, parameters string")
    found = link_tool_calls(spark, calls, spark.createDataFrame([], "conv_id string, turn int, call_id string, content string"), tools)
    rows = {int(r["call_id"]): ([p for p in r["problems"] if p != "no result"], json.loads(r["json"])["arguments"]) for r in found.collect()}
    assert rows[0] == ([], {"a": "\ud83d"}) and rows[5][0] == ["$.\\udc00: unknown"]
    assert all(rows[i] == (["arguments are not JSON"], texts[i]) for i in (1, 2, 6, 7))
    assert rows[3] == (["arguments are nested too deeply"], texts[3]) or rows[3] == (["arguments are not JSON"], texts[3])
