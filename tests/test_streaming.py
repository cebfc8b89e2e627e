"""The streaming jobs end with the same table as their batch counterparts, whatever the
batching, and a re-run from the checkpoint changes nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tabldot import jobs
from tabldot.jobs import Warehouse
from tabldot.sources import schemas, tables
from tabldot.streaming.close_stream import run_close_stream
from tabldot.streaming.snapshot_stream import run_snapshot_stream


def _split(df, folder, name, parts, key):
    """Write ``df`` as ``parts`` files named like the table, to arrive one per batch."""
    for i in range(parts):
        chunk = df.where(F.abs(F.hash(*key)) % parts == i)
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_chunk{i}")
        (part,) = [f for f in os.listdir(f"{folder}/_chunk{i}") if f.endswith(".parquet")]
        os.rename(f"{folder}/_chunk{i}/{part}", f"{folder}/{name}-{i:03d}.parquet")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_close_stream_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    stamp = dt.datetime(2026, 7, 1, 11, 30)
    batch = _rows(jobs.close_polls(spark, root, updated_at=stamp, warehouse=f"{scratch}/batch"))
    source = f"{scratch}/source"
    reactions = tables.read_table(spark, root, "reactions")
    _split(reactions.unionByName(reactions.limit(5)), source, "reactions", 3, ["message_ts", "emoji"])
    wh = Warehouse(spark, root, f"{scratch}/stream")
    streamed = _rows(run_close_stream(wh, stamp, files_per_trigger=1, source_root=source))
    assert streamed == batch
    assert _rows(run_close_stream(wh, stamp, files_per_trigger=1, source_root=source)) == batch


def test_snapshot_stream_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    batch = _rows(jobs.refresh_menu_days(spark, root, warehouse=f"{scratch}/batch"))
    source = f"{scratch}/source"
    captures = tables.read_table(spark, root, "page_captures")
    _split(captures, source, "page_captures", 3, ["scraped_at"])
    wh = Warehouse(spark, root, f"{scratch}/stream")
    assert _rows(run_snapshot_stream(wh, files_per_trigger=1, source_root=source)) == batch


def test_pages_are_parsed_once(spark, data_dir, scratch):
    """Late captures of a day are taken in although the files of earlier ones are gone."""
    root, source = f"{data_dir}/sf0.01", f"{scratch}/source"
    captures = tables.read_table(spark, root, "page_captures")
    expected = _rows(jobs.refresh_menu_days(spark, root, warehouse=f"{scratch}/batch"))
    _split(captures, source, "page_captures", 2, ["menu_slug"])
    os.makedirs(f"{scratch}/first")
    os.rename(f"{source}/page_captures-001.parquet", f"{scratch}/late.parquet")
    wh = Warehouse(spark, root, f"{scratch}/stream")
    run_snapshot_stream(wh, source_root=source)
    os.rename(f"{source}/page_captures-000.parquet", f"{scratch}/first/gone.parquet")
    os.rename(f"{scratch}/late.parquet", f"{source}/page_captures-001.parquet")
    assert _rows(run_snapshot_stream(wh, source_root=source)) == expected
    log = spark.read.parquet(wh.table("pages_log"))
    assert log.count() == captures.count() and "html" not in log.columns


def test_ties_across_batches_go_to_the_greater_html(spark, scratch):
    day, at = dt.date(2026, 7, 1), dt.datetime(2026, 7, 1, 8)
    card = '<div class="food-item"><a data-prd-id="5" href="/online-ozel-menu"></a><h6 class="search-el">{}</h6></div>Branch 0'
    group = '<div class="modifierGrupModifierList"><label class="modifier-option"><input value="1"></label></div>'
    url = "https://s.example/product/online-ozel-menu"
    pages = [[(None, "u", card.format("Zeytin"))], [(None, "u", card.format("Ayran")), ("online-ozel-menu", url, group)]]
    for i, rows in enumerate(pages):
        frame = spark.createDataFrame([(1, day, slug, url, 200, html, at) for slug, url, html in rows], schemas.PAGE_CAPTURES)
        frame.write.parquet(f"{scratch}/root/page_captures-{i}.parquet")
    spark.createDataFrame([(1, "B", "Branch 0", "https://s.example", None)], schemas.BRANCHES).write.parquet(f"{scratch}/root/branches.parquet")
    spark.createDataFrame([], schemas.MENUS).write.parquet(f"{scratch}/root/menus.parquet")
    (row,) = run_snapshot_stream(Warehouse(spark, f"{scratch}/root", f"{scratch}/wh")).collect()
    assert (row.menu_name, row.option_id) == ("Zeytin", "1")


def test_a_first_file_without_captures_changes_nothing(spark, data_dir, scratch):
    root, source = f"{data_dir}/sf0.001", f"{scratch}/source"
    spark.createDataFrame([], schemas.PAGE_CAPTURES).write.parquet(f"{source}/page_captures-0.parquet")
    stored = tables.read_table(spark, root, "menus").select(*schemas.MENU_COLUMNS)
    assert _rows(run_snapshot_stream(Warehouse(spark, root, f"{scratch}/wh"), source_root=source)) == _rows(stored)


def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch):
    root, folder = f"{data_dir}/sf0.01", f"{scratch}/root"
    for name in ("votes", "posted", "reactions", "users"):
        tables.read_table(spark, root, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    stamp = dt.datetime(2026, 7, 1, 11, 30)
    batch = _rows(jobs.close_polls(spark, root, updated_at=stamp, warehouse=f"{scratch}/batch"))
    assert _rows(jobs.stream_close_polls(spark, folder, stamp, f"{scratch}/stream")) == batch
