"""Partition rewrites keep every other date and branch; re-running changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabldot import jobs
from tabldot.sources import schemas, tables


def test_rewrite_dates_keeps_other_dates(spark, scratch):
    votes = spark.createDataFrame(
        [(b, dt.datetime(2026, 6, d, 8), dt.date(2026, 6, d), "c", "[]", None, None, None, None)
         for b in (1, 2) for d in (1, 2)], schemas.VOTES)
    path = f"{scratch}/votes"
    tables.write_partitioned(votes, path)
    stored = tables.read_path(spark, path, "votes")
    changed = stored.where(F.col("menu_date") == dt.date(2026, 6, 1)).withColumn(
        "summary", F.when(F.col("branch_id") == 1, F.lit("new")))
    tables.rewrite_dates(changed, path)
    after = tables.read_path(spark, path, "votes")
    assert after.count() == 4
    assert after.where("summary = 'new'").count() == 1
    assert after.where(F.col("menu_date") == dt.date(2026, 6, 2)).count() == 2


def test_close_polls_twice_changes_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    stamp = dt.datetime(2026, 7, 1, 11, 30)
    first = jobs.close_polls(spark, root, updated_at=stamp, warehouse=scratch)
    first_rows = first.collect()
    second = jobs.close_polls(spark, root, updated_at=dt.datetime(2026, 7, 2, 11, 30), warehouse=scratch)
    assert sorted(map(tuple, second.collect()), key=str) == sorted(map(tuple, first_rows), key=str)
    original = tables.read_table(spark, root, "votes")
    assert len(first_rows) == original.count()


def test_refresh_keeps_uncaptured_days(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    stored = tables.read_table(spark, root, "menus")
    merged = jobs.refresh_menu_days(spark, root, warehouse=scratch)
    captured = tables.read_table(spark, root, "page_captures").select("branch_id", "menu_date").distinct()
    untouched = stored.join(captured, ["branch_id", "menu_date"], "left_anti")
    kept = merged.join(captured, ["branch_id", "menu_date"], "left_anti")
    assert untouched.exceptAll(kept).count() == 0 and kept.exceptAll(untouched).count() == 0
    first = sorted(map(tuple, merged.collect()), key=str)
    again = jobs.refresh_menu_days(spark, root, warehouse=scratch)
    assert sorted(map(tuple, again.collect()), key=str) == first


def test_daily_run_is_safe_to_repeat(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    stamp = dt.datetime(2026, 7, 20, 8, 10)
    first = sorted(map(tuple, jobs.daily_lunch_run(spark, root, created_at=stamp, seed=5, warehouse=scratch).collect()),
                   key=str)
    votes_after_first = tables.read_path(spark, f"{scratch}/votes", "votes").count()
    menus_after_first = tables.read_path(spark, f"{scratch}/menus", "menus").count()
    again = sorted(map(tuple, jobs.daily_lunch_run(spark, root, created_at=stamp, seed=5, warehouse=scratch).collect()),
                   key=str)
    assert again == first
    assert tables.read_path(spark, f"{scratch}/votes", "votes").count() == votes_after_first
    assert tables.read_path(spark, f"{scratch}/menus", "menus").count() == menus_after_first
    polls = {(r[0], r[2]) for r in first}
    quarantined = {(r.branch_id, r.menu_date) for r in
                   tables.read_path(spark, f"{scratch}/capture_quarantine", "capture_quarantine").collect()}
    assert polls and not (polls & quarantined)
    new_polls = tables.read_path(spark, f"{scratch}/votes", "votes").where(F.col("created_at") == stamp)
    assert new_polls.count() == len(polls) and new_polls.where("updated_at IS NOT NULL").count() == 0


def _poll(branch, day, created, message=None, updated=None):
    meals = '[{"index": 1, "type": "Fit", "menu_slug": "x", "default": true, "total_price": 90.5, "label": "m"}]'
    return (branch, created, dt.date(2026, 6, day), message, meals, None, "[]" if updated else None, None, updated)


def test_a_stopped_rewrite_is_finished_by_the_next_run(spark, scratch):
    old, new = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 5)
    path = f"{scratch}/warehouse/votes"
    tables.write_partitioned(spark.createDataFrame([_poll(1, 1, old)], schemas.VOTES), path)
    # The day that the stopped run had removed and not yet put back, with both branches' rows.
    whole = spark.createDataFrame([_poll(1, 2, new), _poll(2, 2, old)], schemas.VOTES)
    whole.write.parquet(f"{path}_rewrites/1")
    for _ in range(2):
        rows = jobs.create_votes_table(spark, f"{scratch}/nothing", f"{scratch}/warehouse").collect()
        assert sorted((r["branch_id"], r["menu_date"].day) for r in rows) == [(1, 1), (1, 2), (2, 2)]


def test_votes_table_of_a_new_deployment(spark, scratch):
    created = jobs.create_votes_table(spark, f"{scratch}/nothing", scratch)
    assert created.columns == schemas.VOTE_COLUMNS and created.count() == 0
    tables.append_rows(spark.createDataFrame([_poll(1, 1, dt.datetime(2026, 6, 1))], schemas.VOTES), f"{scratch}/votes")
    assert jobs.create_votes_table(spark, f"{scratch}/nothing", scratch).count() == 1


def test_composed_days_without_message_do_not_stop_an_older_poll(spark, scratch):
    run, old, stamp = dt.datetime(2026, 6, 5), dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 6)
    root = f"{scratch}/root"
    frames = {
        "votes": [_poll(1, 8, run), _poll(1, 9, run), _poll(1, 1, old, "m1")],
        "posted": [], "reactions": [(1, "m1", "one", ["u"])], "users": [("u", "Ann", "ann", False)],
    }
    for name, rows in frames.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    rows = jobs.close_polls(spark, root, updated_at=stamp, warehouse=f"{scratch}/warehouse").collect()
    assert {r["menu_date"].day: r["updated_at"] for r in rows} == {8: None, 9: None, 1: stamp}


def test_lunch_costs_and_a_winner_without_tally(spark):
    from tabldot.plans.poll_history import lunch_costs, winner_history

    first, second = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)
    votes = spark.createDataFrame([_poll(1, 1, first, "a", second), _poll(1, 1, second, "b", second)] * 2, schemas.VOTES)
    assert {r["winner_index"] for r in winner_history(votes).collect()} == {1}
    assert [tuple(r) for r in lunch_costs(votes).collect()] == [(1, dt.date(2026, 6, 1), 1, 0, 90.5, 90.5, 90.5, 90.5)]


def test_hot_dishes_of_a_small_share(spark):
    from tabldot.plans.snapshot_reports import approx_hot_dishes

    names = spark.range(3000).selectExpr("concat('dish ', id) as option_name", "explode(sequence(1, if(id < 40, 20, 3))) as n")
    found = {r["dish"] for r in approx_hot_dishes(names, 0.002).collect()}
    assert found == {f"dish {i}" for i in range(40)}
