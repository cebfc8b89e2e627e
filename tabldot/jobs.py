"""Entry points: each reads the tables below ``root`` with explicit schemas and runs a job.

Read-only reports return their DataFrame. Jobs that change a table (the snapshot, the
calorie lookup, the votes table) write to a *warehouse* folder -- by default a fresh
folder below the session's ``spark.checkpoint.dir`` -- and return the table as it stands
afterwards. A stored table missing from the warehouse is first seeded from ``root``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.plans import calories as cal_plan
from tabldot.plans import captures as cap
from tabldot.plans import compose as comp
from tabldot.plans import poll_history as hist
from tabldot.plans import repairs as fix
from tabldot.plans import snapshot_reports as rep
from tabldot.plans import voting as vote
from tabldot.plans.checks import column_checks, write_checked
from tabldot.session import apply_job_settings, exists, ship_package, work_dir
from tabldot.sources import tables
from tabldot.sources.schemas import MENU_COLUMNS, VOTE_COLUMNS


def _prepare(spark: SparkSession) -> None:
    apply_job_settings(spark)
    ship_package(spark)


def _read(spark, root, name) -> DataFrame:
    _prepare(spark)
    return tables.read_table(spark, root, name)


class Warehouse:
    """Folders of the tables a job maintains, and the staging area next to them."""

    def __init__(self, spark: SparkSession, root: str, path: str | None = None, name: str = "warehouse"):
        _prepare(spark)
        self.spark = spark
        self.root = root
        self.path = (path or work_dir(spark, name)).rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def staging(self, name: str) -> str:
        return f"{self.path}/_staging/{name}-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}"

    def stored(self, name: str) -> DataFrame:
        """The maintained table ``name``, seeded from ``root`` when it does not exist yet.

        A new deployment has no table below ``root`` either; then an empty one is created.
        """
        path = self.table(name)
        tables.finish_rewrites(self.spark, path)
        if not exists(self.spark, f"{path}/_SUCCESS"):
            if exists(self.spark, tables.table_path(self.root, name)):
                tables.write_partitioned(tables.read_table(self.spark, self.root, name), path)
            else:
                tables.ensure_table(self.spark, path, name)
        return tables.read_path(self.spark, path, name)


# --- calories ---------------------------------------------------------------------------

def calorie_lookup(spark, root, warehouse: str | None = None) -> DataFrame:
    """Rebuild the calorie lookup over all history; replace the stored table only when its
    not-null checks pass (otherwise the previous table stays)."""
    wh = Warehouse(spark, root, warehouse, "calories")
    lookup = cal_plan.calorie_lookup(tables.read_table(spark, root, "menus"))
    staged = wh.staging("calories")
    failed = write_checked(lookup, staged, column_checks(cal_plan.REQUIRED))
    result = spark.read.parquet(staged)
    if not failed:
        tables.replace_table(result, wh.table("calories"))
    return result


def calorie_checks(spark, root):
    return cal_plan.calorie_checks(cal_plan.calorie_lookup(_read(spark, root, "menus")))


def dish_calorie_components(spark, root):
    return cal_plan.dish_calorie_components(_read(spark, root, "menus"))


def calorie_rule_hits(spark, root):
    return cal_plan.calorie_rule_hits(_read(spark, root, "menus"))


# --- snapshot reports -------------------------------------------------------------------

def orderable_options(spark, root, day=None):
    return rep.orderable_options(_read(spark, root, "menus"), day)


def count_options(spark, root, day=None):
    return rep.count_options(_read(spark, root, "menus"), day)


def dish_catalog(spark, root):
    return rep.dish_catalog(_read(spark, root, "menus"))


def menu_checks(spark, root):
    return rep.menu_checks(_read(spark, root, "menus"))


def snapshot_day_stats(spark, root):
    return rep.snapshot_day_stats(_read(spark, root, "menus"))


def missing_snapshot_days(spark, root):
    return rep.missing_snapshot_days(_read(spark, root, "menus"))


def menu_id_changes(spark, root):
    return rep.menu_id_changes(_read(spark, root, "menus"))


def base_price_changes(spark, root):
    return rep.base_price_changes(_read(spark, root, "menus"))


def base_price_outliers(spark, root):
    return rep.base_price_outliers(_read(spark, root, "menus"))


def availability_rates(spark, root):
    return rep.availability_rates(_read(spark, root, "menus"))


def top_dishes_per_branch(spark, root, k: int = 10):
    return rep.top_dishes_per_branch(_read(spark, root, "menus"), k)


def approx_distinct_dishes(spark, root):
    return rep.approx_distinct_dishes(_read(spark, root, "menus"))


def approx_hot_dishes(spark, root, share: float = 0.01):
    return rep.approx_hot_dishes(_read(spark, root, "menus"), share)


def option_price_changes(spark, root):
    return rep.option_price_changes(_read(spark, root, "menus"))


def dish_variants(spark, root):
    return rep.dish_variants(_read(spark, root, "menus"))


def unscored_dishes(spark, root, as_of=None):
    return rep.unscored_dishes(_read(spark, root, "menus"), as_of)


# --- composition ------------------------------------------------------------------------

def meal_picks(spark, root, seed=0):
    return comp.meal_picks(_read(spark, root, "menus"), seed)


def meal_prices(spark, root, seed=0):
    return comp.meal_prices(_read(spark, root, "menus"), seed)


def meal_calories(spark, root, seed=0):
    return comp.meal_calories(_read(spark, root, "menus"), seed)


def meal_ranges(spark, root):
    return comp.meal_ranges(_read(spark, root, "menus"))


def default_meals(spark, root, seed=0):
    return comp.default_meals(_read(spark, root, "menus"), seed)


def daily_mottos(spark, root, lines=None):
    return comp.daily_mottos(_read(spark, root, "menus"), lines)


def poll_announcements(spark, root, created_at=None, seed=0):
    return comp.poll_announcements(_read(spark, root, "menus"), _read(spark, root, "branches"), created_at, seed)


def append_polls(wh: Warehouse, meals: DataFrame) -> None:
    """Create the votes table if missing (never wiping rows) and append one open poll per
    branch day. A poll already stored for the same branch, instant and day is not appended again,
    so a run that stopped part-way adds the days it still lacks."""
    key = ["branch_id", "created_at", "menu_date"]
    polls = comp.poll_rows(meals).join(wh.stored("votes").select(*key).distinct(), key, "left_anti")
    staged = wh.staging("polls")
    polls.select(*VOTE_COLUMNS).write.mode("overwrite").parquet(staged)
    tables.append_rows(wh.spark.read.parquet(staged).select(*VOTE_COLUMNS), wh.table("votes"))


def create_votes_table(spark, root, warehouse: str | None = None):
    """The stored votes table, created empty if there is none; a stored one is left as it is."""
    return Warehouse(spark, root, warehouse, "votes").stored("votes").select(*VOTE_COLUMNS)


def compose_polls(spark, root, created_at=None, days=None, seed=0, warehouse: str | None = None):
    """Compose and append one open poll per branch day; returns the composed meals."""
    wh = Warehouse(spark, root, warehouse, "compose")
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    meals = comp.poll_meals(tables.read_table(spark, root, "menus"), created_at, days, seed)
    staged = wh.staging("meals")
    meals.write.mode("overwrite").parquet(staged)
    meals = spark.read.parquet(staged)
    append_polls(wh, meals)
    return meals.select(*comp.COMPOSE_COLUMNS)


# --- stored polls -----------------------------------------------------------------------

def poll_menu_items(spark, root):
    return hist.poll_menu_items(_read(spark, root, "votes"))


def poll_response_items(spark, root):
    return hist.poll_response_items(_read(spark, root, "votes"))


def poll_tally_items(spark, root):
    return hist.poll_tally_items(_read(spark, root, "votes"))


def closed_poll_consistency(spark, root):
    return hist.closed_poll_consistency(_read(spark, root, "votes"))


def winner_history(spark, root):
    return hist.winner_history(_read(spark, root, "votes"))


def lunch_costs(spark, root):
    return hist.lunch_costs(_read(spark, root, "votes"))


def menu_type_win_rates(spark, root):
    return hist.menu_type_win_rates(_read(spark, root, "votes"))


def dish_pick_frequency(spark, root):
    return hist.dish_pick_frequency(_read(spark, root, "votes"))


def voter_participation(spark, root):
    return hist.voter_participation(_read(spark, root, "votes"))


def approx_distinct_voters(spark, root):
    return hist.approx_distinct_voters(_read(spark, root, "votes"))


def user_vote_history(spark, root):
    return hist.user_vote_history(_read(spark, root, "votes"), _read(spark, root, "users"))


def approx_meal_calorie_quantiles(spark, root):
    return hist.approx_meal_calorie_quantiles(_read(spark, root, "votes"))


def duplicate_polls(spark, root):
    return hist.duplicate_polls(_read(spark, root, "votes"))


def stale_open_polls(spark, root, as_of=None, min_age: int = 1):
    return hist.stale_open_polls(_read(spark, root, "votes"), as_of, min_age)


def poll_snapshot_mismatches(spark, root):
    from tabldot.plans.reconcile import poll_snapshot_mismatches as mismatches
    return mismatches(_read(spark, root, "votes"), _read(spark, root, "menus"))


def branch_activity(spark, root):
    from tabldot.plans.reconcile import branch_activity as activity
    return activity(_read(spark, root, "branches"), _read(spark, root, "menus"), _read(spark, root, "votes"))


# --- vote collection --------------------------------------------------------------------

def staged_in(wh: "Warehouse"):
    def stage(df: DataFrame, name: str) -> DataFrame:
        path = wh.staging(name)
        df.write.mode("overwrite").parquet(path)
        return wh.spark.read.parquet(path)
    return stage


def _collection(spark, root, policy="lowest") -> vote.Collection:
    """Read-only reports share memoised intermediates; their identical sub-plans are
    reused as one exchange at run time, so nothing is staged."""
    return vote.Collection(_read(spark, root, "votes"), _read(spark, root, "posted"),
                           _read(spark, root, "reactions"), _read(spark, root, "users"), policy)


def pending_polls(spark, root):
    return vote.pending_polls(_read(spark, root, "votes"), _read(spark, root, "posted"))


def latest_polls(spark, root, pending_only: bool = True):
    return vote.latest_polls(_read(spark, root, "votes"), pending_only)


def unclosable_polls(spark, root, as_of=None):
    return vote.unclosable_polls(_read(spark, root, "votes"), _read(spark, root, "posted"), as_of)


def flatten_reactions(spark, root):
    return vote.flatten_reactions(_read(spark, root, "reactions"))


def orphan_reactions(spark, root):
    return vote.orphan_reactions(_read(spark, root, "reactions"), _read(spark, root, "votes"),
                                 _read(spark, root, "posted"))


def resolve_ballots(spark, root, policy="lowest"):
    return _collection(spark, root, policy).ballots()


def multi_voters(spark, root):
    return _collection(spark, root).multi_voters()


def vote_reminders(spark, root, day=None):
    return vote.vote_reminders(_read(spark, root, "votes"), _read(spark, root, "posted"),
                               _read(spark, root, "reactions"), _read(spark, root, "users"), day)


def vote_counts(spark, root):
    return _collection(spark, root).vote_counts().select("branch_id", "created_at", "index", "label", "votes")


def poll_totals(spark, root):
    return _collection(spark, root).poll_totals()


def poll_winners(spark, root):
    return _collection(spark, root).poll_winners()


def ranked_results(spark, root):
    return _collection(spark, root).ranked_results()


def poll_summaries(spark, root):
    return _collection(spark, root).summaries()


def result_messages(spark, root):
    return _collection(spark, root).result_messages()


def rewrite_votes(wh: Warehouse, new_votes: DataFrame, changed: DataFrame) -> DataFrame:
    """Rewrite the votes partitions of the dates in ``changed`` with ``new_votes``' rows."""
    rows = tables.on_dates(new_votes, tables.date_list(changed)).select(*VOTE_COLUMNS)
    tables.rewrite_dates(rows, wh.table("votes"))
    return tables.read_path(wh.spark, wh.table("votes"), "votes")


def close_polls(spark, root, updated_at=None, policy="lowest", warehouse: str | None = None):
    """Collect votes for every closable poll and rewrite those polls' date partitions."""
    wh = Warehouse(spark, root, warehouse, "close")
    stored = wh.stored("votes")
    posted = tables.read_table(spark, root, "posted")
    # Polls without a message stay open, so it doesn't matter whether they can be told apart.
    closable = vote.closable_polls(stored, posted).select(*vote.POLL).distinct()
    dupes = vote.duplicate_poll_keys(stored.join(closable, vote.POLL, "left_semi")).take(5)
    if dupes:
        raise ValueError(f"open polls share a key, refusing to update: {dupes}")
    updated_at = updated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    collection = vote.Collection(stored, posted, tables.read_table(spark, root, "reactions"),
                                 tables.read_table(spark, root, "users"), policy, stage=staged_in(wh))
    results = collection.results(updated_at)
    changed = collection.polls().select("menu_date")
    return rewrite_votes(wh, vote.apply_results(stored, results), changed)


def record_message_ids(spark, root, warehouse: str | None = None):
    """Fill missing message ids from the posted messages; rewrites only affected dates."""
    wh = Warehouse(spark, root, warehouse, "messages")
    stored = wh.stored("votes")
    posted = tables.read_table(spark, root, "posted")
    filled = vote.record_message_ids(stored, posted)
    changed = stored.where(F.col("message_ts").isNull()).join(
        posted.select("branch_id", "created_at").distinct(), ["branch_id", "created_at"], "left_semi")
    return rewrite_votes(wh, filled, changed)


# --- repairs ----------------------------------------------------------------------------

def clean_menu_history(spark, root, warehouse: str | None = None):
    """A repaired copy of all stored menus, written as the table ``menu_history``."""
    wh = Warehouse(spark, root, warehouse, "history")
    menus, stage = tables.read_table(spark, root, "menus"), staged_in(wh)
    # Both are small, which Spark sees once they are written.
    spellings, usual = stage(fix.main_spellings(menus), "spellings"), stage(fix.usual_prices(menus), "usual-prices")
    tables.write_partitioned(fix.clean_menu_history(menus, spellings, usual), wh.table("menu_history"))
    return tables.read_path(spark, wh.table("menu_history"), "menus").select(*MENU_COLUMNS)


def repair_open_polls(spark, root, seed=0, warehouse: str | None = None):
    """Replace dishes of open polls that their menus no longer offer; returns the meals concerned."""
    wh = Warehouse(spark, root, warehouse, "repairs")
    stored, menus = wh.stored("votes"), wh.table("menus")
    has_own = exists(spark, f"{menus}/_SUCCESS")
    menus = tables.read_path(spark, menus, "menus") if has_own else tables.read_table(spark, root, "menus")
    lost = staged_in(wh)(fix.lost_meals(stored, menus, seed), "lost-meals")
    changed = lost.where("repaired").select("menu_date")
    rewrite_votes(wh, fix.with_repairs(stored, lost), changed)
    return fix.repair_report(lost)


# --- captures ---------------------------------------------------------------------------

def _capture_run(spark, root, stage: str | None = None) -> cap.CaptureRun:
    return cap.CaptureRun(_read(spark, root, "page_captures"), _read(spark, root, "branches"), stage)


def latest_captures(spark, root):
    return cap.latest_captures(_read(spark, root, "page_captures"), _read(spark, root, "branches"))


def branch_guard_failures(spark, root):
    return cap.branch_guard_failures(_read(spark, root, "page_captures"), _read(spark, root, "branches"))


def missing_markup(spark, root):
    """How often captured pages lack what the extractor reads, per day and element."""
    return cap.missing_markup(_capture_run(spark, root).parsed())


def capture_run_report(spark, root):
    return cap.capture_run_report(_read(spark, root, "page_captures"))


def card_prices(spark, root):
    return cap.card_prices(_read(spark, root, "page_captures"))


def surcharge_formats(spark, root):
    return cap.surcharge_formats(_read(spark, root, "page_captures"))


def capture_quarantine(spark, root, warehouse: str | None = None):
    """The rejected branch days, also written to the quarantine table."""
    wh = Warehouse(spark, root, warehouse, "quarantine")
    run = cap.CaptureRun(tables.read_table(spark, root, "page_captures"),
                         tables.read_table(spark, root, "branches"), wh.staging("parsed"))
    captures = tables.read_table(spark, root, "page_captures")
    write_quarantine(wh, run.quarantine(), captures.select("branch_id", "menu_date").distinct())
    return tables.read_path(spark, wh.table("capture_quarantine"), "capture_quarantine")


def menu_cards(spark, root):
    return _capture_run(spark, root).menu_cards()


def option_groups(spark, root):
    return _capture_run(spark, root).option_groups()


def menu_options(spark, root):
    return _capture_run(spark, root).menu_options()


def menu_availability(spark, root):
    return _capture_run(spark, root).menu_availability()


QUARANTINE_COLUMNS = ["branch_id", "menu_date", "reason", "reason_detail", "n_pages"]


def write_quarantine(wh: Warehouse, rejected: DataFrame, considered: DataFrame) -> None:
    """Record the rejected days of this run. On every date the run considered, quarantine
    rows of branch days it did not consider are carried over; the rest are replaced."""
    path = wh.table("capture_quarantine")
    staged = wh.staging("quarantine")
    rejected.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(staged)
    rows = wh.spark.read.parquet(staged).select(*QUARANTINE_COLUMNS)
    tables.finish_rewrites(wh.spark, path)
    if exists(wh.spark, f"{path}/_SUCCESS"):
        old = tables.read_path(wh.spark, path, "capture_quarantine")
        carried = tables.on_dates(old, tables.date_list(considered)).join(
            considered, ["branch_id", "menu_date"], "left_anti")
        rows = carried.unionByName(rows)
        tables.rewrite_dates(rows, path)
    else:
        rows.write.mode("overwrite").partitionBy("menu_date").parquet(path)


def build_snapshot(wh: Warehouse, captures: DataFrame, branches: DataFrame,
                   with_accepted: bool = False, find_pages=None):
    """Quarantine rejected days, stage the snapshot and check it on the way; returns the staged
    rows (and, with ``with_accepted``, the accepted branch days as well). ``find_pages``: see
    :class:`CaptureRun`; then only the days of ``captures`` are used."""
    run = cap.CaptureRun(captures, branches, wh.staging("parsed"), find_pages)
    write_quarantine(wh, run.quarantine(), captures.select("branch_id", "menu_date").distinct())
    staged = wh.staging("snapshot")
    if failed := write_checked(run.snapshot(), staged, cap.snapshot_checks()):
        raise ValueError(f"snapshot: quality checks failed, stored menus left as they are: {failed}")
    snapshot = tables.read_path(wh.spark, staged, "menus")
    if with_accepted:
        return snapshot, run.accepted_days().select("branch_id", "menu_date")
    return snapshot


def recapture_changes(spark, root):
    """What the captured days would change in the stored menus; nothing is written to them."""
    run = _capture_run(spark, root, work_dir(spark, "recapture") + "/parsed")
    return cap.recapture_changes(_read(spark, root, "menus"), run.snapshot())


def snapshot_menus(spark, root, warehouse: str | None = None):
    """Captured pages to snapshot rows, written partitioned by menu_date, replacing only
    the written branch days of the stored snapshot."""
    wh = Warehouse(spark, root, warehouse, "snapshot")
    snapshot = build_snapshot(wh, tables.read_table(spark, root, "page_captures"),
                              tables.read_table(spark, root, "branches"))
    stored = wh.stored("menus")
    tables.rewrite_dates(cap.refreshed_dates(stored, snapshot), wh.table("menus"))
    return snapshot


def refresh_menu_days(spark, root, warehouse: str | None = None):
    """Merge the snapshot of the captured days into the stored menus; returns the whole table."""
    wh = Warehouse(spark, root, warehouse, "refresh")
    snapshot_menus(spark, root, warehouse=wh.path)
    return tables.read_path(spark, wh.table("menus"), "menus").select(*MENU_COLUMNS)


def daily_lunch_run(spark, root, created_at=None, seed=0, warehouse: str | None = None):
    """A whole morning: snapshot, calories, polls and announcements for the captured days."""
    from tabldot.plans.daily import daily_lunch_run as run
    return run(Warehouse(spark, root, warehouse, "daily"), created_at, seed)


def captures_to_winners(spark, root, created_at=None, updated_at=None, seed=0, warehouse: str | None = None):
    """Pages to polls to collected votes to winners, in one run over the same days."""
    from tabldot.plans.daily import captures_to_winners as run
    return run(Warehouse(spark, root, warehouse, "end-to-end"), created_at, updated_at, seed)


def stream_snapshot_menus(spark, root, warehouse: str | None = None, files_per_batch: int = 200):
    from tabldot.streaming.snapshot_stream import run_snapshot_stream
    return run_snapshot_stream(Warehouse(spark, root, warehouse, "snapshot-stream"), files_per_batch)


def stream_close_polls(spark, root, updated_at=None, warehouse: str | None = None, files_per_batch: int = 200):
    from tabldot.streaming.close_stream import run_close_stream
    return run_close_stream(Warehouse(spark, root, warehouse, "close-stream"), updated_at, files_per_batch)
