"""The stages of the corpus pipeline on odd rows, one by one and together."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import pytest

import corpus_pipeline
from tabldot.llm import byte_pairs
from tabldot.llm.texts import in_share

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, key string, row string, deleted int, bits long, component int, "
    "spans string, ids string, lang_pred string"
)
STAGES = dict(corpus_pipeline.STAGES)
# Texts made up for the test.
SOUP = "\n".join(f"The {word} soup of the day is served with bread and a small salad at noon" for word in ("red", "green", "thick", "cold"))
ITEM = "which of these twelve planets is closest to the bright morning star tonight"


def _documents(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), "k", "r", 1, 2, 3, "s", "i", "l") for i, t in texts], schema)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("1", ITEM), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _run(spark, root, name, texts):
    documents = _documents(spark, texts)
    left = STAGES[name](spark, documents, root)
    assert left.columns == documents.columns
    rows = left.collect()
    assert all((r["key"], r["row"], r["deleted"], r["bits"], r["component"], r["spans"], r["ids"]) == ("k", "r", 1, 2, 3, "s", "i") for r in rows)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_language_stage_drops_texts_without_letters(spark, root):
    texts = [(1, SOUP), (1, SOUP), (2, None), (3, ""), (4, "12 -- 7"), (None, SOUP)]
    assert _run(spark, root, "language ID", texts) == [(1, SOUP), (1, SOUP), (None, SOUP)]


def test_line_stage_cuts_later_copies(spark, root):
    texts = [(1, SOUP), (2, f"Own line\n{SOUP}"), (3, SOUP), (4, None), (5, ""), (6, "short"), (6, "short")]
    assert _run(spark, root, "line dedup", texts) == [(1, SOUP), (2, "Own line"), (4, None), (5, ""), (6, "short"), (6, "short")]


def test_near_duplicate_stage_keeps_the_first(spark, root):
    texts = [(3, SOUP), (2, SOUP + "\n"), (2, SOUP + "\n"), (7, "something else altogether"), (8, None), (9, ""), (None, "a third thing of its own")]
    assert _run(spark, root, "SimHash near-dedup", texts) == [(2, SOUP + "\n"), (7, "something else altogether"), (8, None), (None, "a third thing of its own")]


def test_benchmark_stage_cuts_passages(spark, root):
    texts = [(1, f"Quiz. {ITEM.upper()}! Answer: none."), (2, ITEM), (3, None), (4, ""), (5, SOUP), (5, SOUP)]
    assert _run(spark, root, "benchmark decontamination", texts) == [(1, "Quiz. ! Answer: none."), (3, None), (4, ""), (5, SOUP), (5, SOUP)]


def test_encoding_stage_keeps_every_row(spark, root):
    rows = STAGES["byte-level BPE encoding"](spark, _documents(spark, [(1, SOUP), (1, SOUP), (2, None), (None, "")]), root).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"] > 0) for r in rows) == [("1", True), ("1", True), ("2", False), ("None", False)]


def test_encoding_remembers_no_more_than_asked():
    table = byte_pairs.TokenTable(byte_pairs.read_ranks(byte_pairs.multilingual_ranks()))
    text = " ".join(f"soup{i}of{i * i}days" for i in range(500))
    rows = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    encoded = list(byte_pairs._encode(SimpleNamespace(value=table), 50, iter([rows])))
    assert b"".join(table.bytes_of[i] for i in encoded[0]["ids"][0].as_py()) == text.encode()
    for kept in (table.encoder(), table.encoder().pieces, table.valid):
        assert 0 < len(kept) + len(kept.older) <= 100


def test_whole_pipeline(spark, root, data_dir):
    _documents(spark, []).write.mode("overwrite").parquet(f"{root}/documents.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
    found = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert found.join(documents, "doc_id", "left_semi").count() == found.count() > 0.5 * documents.count()


def test_samples_do_not_grow_with_the_table(spark):
    from pyspark.sql import functions as F

    rows = spark.range(2_000_000).select(F.xxhash64("id").alias("h"))
    shares = [1.0, 0.1, 1e-3, 1e-5]
    found = rows.agg(*[F.count_if(in_share(F.col("h"), s)) for s in shares]).first()
    assert found[0] == 2_000_000 and all(abs(n - s * 2e6) < 5 * (s * 2e6) ** 0.5 for n, s in zip(found, shares))
    # A share below one in 2^20 still tells hashes apart whose lowest bits are all 0.
    some = spark.range(1000).select(F.shiftleft("id", 54).alias("h"))
    assert some.agg(F.count_if(in_share(F.col("h"), 1e-7))).first()[0] == pytest.approx(1000 * 1e-7 * 2**20, rel=0.05)
