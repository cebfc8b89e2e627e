"""From captured pages to the daily menu snapshot.

Plan shape, per run over all branches and days:

  page_captures --(narrow: branch facts, token test, SHA-256 of html, HTML parse
  in mapInArrow)--> every capture parsed (compact, no html)
  --(max-aggregate by page; html reread only for pages whose winning key is tied)-->
  latest parsed pages (staged once) --> day checks, cards, groups, options
  --> availability --> snapshot rows (one explode produces option rows and marker rows)

A branch day (DAY) is rejected -- quarantined, no snapshot rows, stored rows untouched --
when its branch is unknown, it has no landing page, any page failed (HTTP >= 400), the
landing page lacks the branch token, or a target card has no captured product page.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabldot.functions.constants import BREAD_GROUP, TARGET_SLUGS
from tabldot.functions.parsing import parse_choose, parse_price, parse_surcharge, product_url, read_surcharge, slug_of
from tabldot.operators.html_pages import parse_pages, parsed_schema
from tabldot.plans.checks import Check, column_checks
from tabldot.session import checkpointed
from tabldot.sources.schemas import MENU_COLUMNS

PAGE = ["branch_id", "menu_date", "menu_slug"]
DAY = ["branch_id", "menu_date"]
MENU = ["branch_id", "menu_date", "menu_slug"]
CAPTURE_COLUMNS = ["branch_id", "menu_date", "menu_slug", "final_url", "status", "html", "scraped_at"]

PASS_THROUGH = (
    "branch_id bigint, menu_date date, menu_slug string, final_url string, status int, "
    "scraped_at timestamp, is_landing boolean, known boolean, token_ok boolean, ok boolean, base_url string, "
    "html_sha string"
)
# Pages are grouped by (branch, day, landing flag, slug); the flag keeps the landing page
# (slug NULL) apart from any product slug, so NULL never has to match in a join.
PAGE_KEY = ["branch_id", "menu_date", "is_landing", "_slug"]
WIN_KEY = ["scraped_at", "status", "final_url"]
def latest_pages(captures: DataFrame) -> DataFrame:
    """The capture that counts for every page: greatest scraped_at, then status, final_url,
    html. A max-aggregate, so repeated captures of a page combine before the shuffle."""
    picked = captures.groupBy(*PAGE).agg(F.max(F.struct("scraped_at", "status", "final_url", "html")).alias("c"))
    return picked.select(*PAGE, "c.final_url", "c.status", "c.html", "c.scraped_at")


def _branch_info(branches: DataFrame) -> DataFrame:
    return branches.select("branch_id", "branch_token", "base_url", F.lit(True).alias("known"))


def _checked(joined: DataFrame, *extra) -> DataFrame:
    """Capture columns plus ``is_landing``, ``known`` (branch listed), ``token_ok`` (landing
    html holds the branch token, case-sensitive) and ``ok``, from captures joined to
    :func:`_branch_info`."""
    is_landing = F.col("menu_slug").isNull()
    known = F.coalesce(F.col("known"), F.lit(False))
    token_ok = F.coalesce(F.col("html").contains(F.col("branch_token")), F.lit(False))
    ok = (F.col("status") < 400) & known & (~is_landing | token_ok)
    return joined.select(
        *CAPTURE_COLUMNS, is_landing.alias("is_landing"), known.alias("known"),
        token_ok.alias("token_ok"), F.coalesce(ok, F.lit(False)).alias("ok"), "base_url", *extra,
    )


def validated(pages: DataFrame, branches: DataFrame) -> DataFrame:
    """Pages with their branch checks (see :func:`_checked`). Spark broadcasts the branches
    while they fit its size limit; then no page is shuffled for the join."""
    return _checked(pages.join(_branch_info(branches), "branch_id", "left"))


def latest_captures(captures: DataFrame, branches: DataFrame) -> DataFrame:
    return validated(latest_pages(captures), branches).select(*CAPTURE_COLUMNS, "is_landing", "ok")


def parse(pages: DataFrame) -> DataFrame:
    """Parse the html of every page; the result carries no html. A failed page holds back its
    whole branch day, so it has nothing to read."""
    if "html_sha" not in pages.columns:
        pages = pages.withColumn("html_sha", F.sha2("html", 256))
    cols = [c.split()[0] for c in PASS_THROUGH.split(", ")]
    html = F.when(F.coalesce("status", F.lit(0)) < 400, F.col("html")).alias("html")
    return pages.select(*cols, html).mapInArrow(parse_pages, parsed_schema(PASS_THROUGH))


def capture_facts(captures: DataFrame, branches: DataFrame) -> DataFrame:
    """Every capture row with its branch checks, and a SHA-256 digest of its html."""
    joined = captures.join(_branch_info(branches), "branch_id", "left")
    return _checked(joined, F.sha2("html", 256).alias("html_sha"))


def parse_captures(captures: DataFrame, branches: DataFrame) -> DataFrame:
    """Every capture row checked and parsed where it is read; the result carries no html."""
    return parse(capture_facts(captures, branches)).withColumn("_slug", F.coalesce("menu_slug", F.lit("")))


# Hexadecimal digits and the same digits mapped in reverse: translating a SHA-256 hex digest
# with them reverses its order, so one max-aggregate finds both the greatest and the least
# digest at the winning key.
HEX_DIGITS = "0123456789abcdef"
HEX_REVERSED = "fedcba9876543210"


Keep = Callable[[DataFrame, str], DataFrame]


def latest_parsed(captures: DataFrame, branches: DataFrame, keep: Keep | None = None) -> DataFrame:
    """The parse of the capture that counts for every page, without shuffling html.

    Every capture is parsed where it is read; only pages whose tie html must settle are read again.
    """
    return latest_of(parse_captures(captures, branches), lambda tied: capture_facts(captures, branches), keep)


def latest_of(parsed: DataFrame, reread: Callable[[DataFrame], DataFrame], keep: Keep | None = None) -> DataFrame:
    """Of captures parsed by :func:`parse_captures`, the one that counts for every page.

    The winner per page is the greatest (scraped_at, status, final_url), one max-aggregate over
    the compact parse output that also tells whether different htmls share that key (their
    greatest and least digests differ). The result is kept once (``keep(df, name)`` materialises
    it; by default a checkpoint), so the Python parse runs a single time. Only tied pages --
    among which the greater html wins -- need their html: ``reread`` gets their keys and returns
    captures with :func:`capture_facts` that hold them, and the chosen html is parsed again.
    """
    keep = keep or (lambda df, name: checkpointed(df))
    fields = [c for c in parsed.columns if c not in PAGE_KEY]
    rest = [c for c in fields if c not in WIN_KEY + ["html_sha"]]
    reversed_sha = F.translate("html_sha", HEX_DIGITS, HEX_REVERSED)
    best = parsed.groupBy(*PAGE_KEY).agg(
        F.max(F.struct(*WIN_KEY, "html_sha", *rest)).alias("w"),
        F.max(F.struct(*WIN_KEY, reversed_sha.alias("r"))).alias("lo"),
    )
    tied = F.col("lo.r") != F.translate("w.html_sha", HEX_DIGITS, HEX_REVERSED)
    winners = keep(best.select(*PAGE_KEY, "w.*", F.coalesce(tied, F.lit(False)).alias("_tied")), "pages")
    columns = [c for c in parsed.columns if c != "_slug"]
    if not winners.where("_tied").take(1):
        return winners.select(*columns)
    tied_keys = winners.where("_tied").select(*PAGE_KEY, *WIN_KEY)
    facts = reread(tied_keys).withColumn("_slug", F.coalesce("menu_slug", F.lit("")))
    others = [c for c in facts.columns if c not in PAGE_KEY + ["html"]]
    chosen = with_keys(facts, tied_keys).groupBy(*PAGE_KEY).agg(
        F.max(F.struct("html", *others)).alias("c")).select(*PAGE_KEY, "c.*")
    settled = parse(chosen).select(*columns)
    return keep(winners.where(~F.col("_tied")).select(*columns).unionByName(settled), "settled")


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose page and winning key are in ``keys``. NULL equals NULL, as a key may hold a NULL final_url."""
    other = keys.select(*[F.col(k).alias(f"_t_{k}") for k in keys.columns])
    return rows.join(other, [rows[k].eqNullSafe(other[f"_t_{k}"]) for k in keys.columns], "left_semi")


def parse_all(captures: DataFrame) -> DataFrame:
    """Parse every capture row (duplicates included), for format audits."""
    rows = captures.select(
        *CAPTURE_COLUMNS[:5], "scraped_at", F.col("menu_slug").isNull().alias("is_landing"),
        F.lit(None).cast("boolean").alias("known"), F.lit(None).cast("boolean").alias("token_ok"),
        F.lit(None).cast("boolean").alias("ok"), F.lit(None).cast("string").alias("base_url"),
        F.lit(None).cast("string").alias("html_sha"), "html",
    )
    return rows.mapInArrow(parse_pages, parsed_schema(PASS_THROUGH))


def branch_guard_failures(captures: DataFrame, branches: DataFrame) -> DataFrame:
    """Landing captures whose page does not show the expected branch (or whose branch is
    unknown); a missing html shows none. ``is_latest`` marks the capture that counts for the day,
    chosen as in :func:`latest_pages`. One row per distinct capture."""
    landing = captures.where(F.col("menu_slug").isNull())
    tokens = branches.select("branch_id", "branch_token")
    identity = F.struct("scraped_at", "status", "final_url", F.sha2("html", 256).alias("html_sha"))
    has_token = F.coalesce(F.col("html").contains(F.col("branch_token")), F.lit(False))
    other_case = F.coalesce(F.lower(F.col("html")).contains(F.lower(F.col("branch_token"))), F.lit(False))
    failures = landing.join(tokens, "branch_id", "left").where(~has_token).select(
        *DAY, identity.alias("capture"), other_case.alias("token_other_case")).distinct()
    latest = latest_pages(landing).select(*DAY, identity.alias("latest"))
    return failures.join(latest, DAY).select(
        *DAY, "capture.scraped_at", "token_other_case", F.col("capture").eqNullSafe(F.col("latest")).alias("is_latest"))


def missing_markup(pages: DataFrame) -> DataFrame:
    """Per day and element, how many places of the parsed ``pages`` should hold it and how many lack it.

    Only pages that can be trusted count: those with ``ok``, and of product pages those that were not
    redirected. An element without text is there; a price or number that can't be read is not.
    """
    on_product = F.coalesce(F.col("final_url").contains(F.concat(F.lit("/product/"), F.col("menu_slug"))), F.lit(False))
    sound = pages.where(F.col("ok") & (F.col("is_landing") | on_product))
    size = lambda places: F.size(places).cast("bigint")
    lacking = lambda places, has: size(F.filter(places, lambda x: ~F.coalesce(has(x), F.lit(False))))
    total = lambda field: F.aggregate("groups", F.lit(0).cast("bigint"), lambda n, g: n + g[field])
    page = lambda own: own.cast("bigint")
    options = F.flatten(F.transform("groups", lambda g: g["options"]))
    counts = {
        "landing_page": (page(F.col("is_landing")), page(F.col("is_landing") & (F.size("cards") == 0))),
        "product_page": (page(~F.col("is_landing")), page(~F.col("is_landing") & (F.size("groups") == 0))),
        "card_link": (size("cards"), lacking("cards", lambda c: c["has_link"])),
        "card_name": (size("cards"), lacking("cards", lambda c: c["h6_text"].isNotNull())),
        "card_description": (size("cards"), lacking("cards", lambda c: c["p_text"].isNotNull())),
        "card_price": (size("cards"), lacking("cards", lambda c: parse_price(c["card_text"]).isNotNull())),
        "group_name": (size("groups"), lacking("groups", lambda g: g["has_name"])),
        "group_choose": (size("groups"), lacking("groups", lambda g: g["choose_raw"].rlike(r"^[0-9]+\z"))),
        "option_input": (total("n_listed"), total("n_listed") - size(options)),
        "option_name": (total("n_listed"), total("n_unnamed")),
        "option_price": (size(options), lacking(options, lambda o: read_surcharge(o["price_raw"]).isNotNull())),
    }
    rows = F.array(*[
        F.struct(F.lit(element).alias("element"), n_total.alias("n_total"), n_missing.alias("n_missing"))
        for element, (n_total, n_missing) in counts.items()
    ])
    return sound.select("menu_date", F.inline(rows)).groupBy("menu_date", "element").agg(
        F.sum("n_total").alias("n_total"), F.sum("n_missing").alias("n_missing")).where("n_total > 0")


def capture_run_report(captures: DataFrame) -> DataFrame:
    """Per branch day: rows, repeated rows, capture runs, failed pages, lateness.

    Row identity uses a SHA-256 of the html instead of the page itself, so the wide column
    is hashed in place and never shuffled.
    """
    hashed = captures.select(
        *[c for c in CAPTURE_COLUMNS if c != "html"], F.sha2("html", 256).alias("_h"))
    per_row = hashed.groupBy(*hashed.columns).agg(F.count("*").alias("_c"))
    per_day = per_row.groupBy(*DAY).agg(
        F.sum("_c").alias("n_rows"),
        F.count("*").alias("_distinct"),
        F.countDistinct(F.when(F.col("menu_slug").isNull(), F.col("scraped_at"))).alias("n_landing"),
        F.max("scraped_at").alias("last_scraped_at"),
        F.min("scraped_at").alias("_first"),
    )
    page_latest = captures.groupBy(*PAGE).agg(F.max(F.struct("scraped_at", "status")).alias("c"))
    failed = page_latest.where(F.col("c.status") >= 400).groupBy(*DAY).agg(F.count("*").alias("n_failed"))
    out = per_day.join(failed, DAY, "left")
    return out.select(
        *DAY, F.col("n_rows").cast("bigint"), (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_repeated"),
        "n_landing", F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"), "last_scraped_at",
        F.datediff(F.to_date("_first"), F.col("menu_date")).cast("int").alias("late_days"),
    )


def card_prices(captures: DataFrame) -> DataFrame:
    """Every distinct card text on any landing capture, with the price it parses to."""
    cards = parse_all(captures.where(F.col("menu_slug").isNull())).select(F.explode("cards").alias("c"))
    return cards.groupBy(F.col("c.card_text").alias("card_text")).agg(F.count("*").alias("n_cards")).select(
        "card_text", parse_price(F.col("card_text")).alias("price"), "n_cards")


def surcharge_formats(captures: DataFrame) -> DataFrame:
    """Every distinct raw surcharge attribute on any product capture and what it becomes."""
    groups = parse_all(captures.where(F.col("menu_slug").isNotNull())).select(F.explode("groups").alias("g"))
    raws = groups.select(F.explode("g.options").alias("o")).select(F.col("o.price_raw").alias("raw"))
    counted = raws.groupBy("raw").agg(F.count("*").alias("n_options"))
    parsed = parse_surcharge(F.col("raw"))
    return counted.select(
        "raw", parsed.alias("parsed"),
        ((parsed == 0.0) & F.coalesce(F.col("raw").rlike("[1-9]"), F.lit(False))).alias("read_as_free"),
        "n_options",
    )


class CaptureRun:
    """All stages of turning captures into a snapshot, sharing one parse of the latest pages.

    ``stage`` decides how the parsed pages are kept for their several consumers: a folder
    path writes them there as Parquet (a lineage cut that survives lost executors);
    ``None`` uses ``DataFrame.checkpoint()`` into the session's checkpoint folder.
    ``find_pages`` finds the parsed pages another way, for captures that were parsed before.
    """

    def __init__(self, captures: DataFrame, branches: DataFrame, stage: str | None = None,
                 find_pages: Callable[[Keep], DataFrame] | None = None):
        self.find_pages = find_pages or (lambda keep: latest_parsed(captures, branches, keep))
        self.captures = captures
        self.branches = branches
        self.stage = stage
        self._parsed = None
        self._memo: dict = {}

    def _keep(self, name, build) -> DataFrame:
        """Materialise a small intermediate read by several steps (written next to the
        staged parse, or checkpointed) so its plan runs once."""
        if name not in self._memo:
            df = build()
            if self.stage:
                path = f"{self.stage}-{name}"
                df.write.mode("overwrite").parquet(path)
                df = df.sparkSession.read.parquet(path)
            else:
                df = checkpointed(df)
            self._memo[name] = df
        return self._memo[name]

    # -- pages -------------------------------------------------------------------------
    def latest(self) -> DataFrame:
        return validated(latest_pages(self.captures), self.branches)

    def parsed(self) -> DataFrame:
        """The parse of every page's latest capture, materialised once for all steps."""
        if self._parsed is None:
            self._parsed = self.find_pages(lambda df, name: self._keep(name, lambda: df))
        return self._parsed

    # -- day checks --------------------------------------------------------------------
    def day_checks(self) -> DataFrame:
        return self._memo.setdefault("day_checks", self._day_checks())

    def _day_checks(self) -> DataFrame:
        pages = self.parsed()
        return pages.groupBy(*DAY).agg(
            F.max("known").alias("known"),
            F.count_if("is_landing").alias("n_landing"),
            F.min(F.when(F.col("status") >= 400, F.col("status"))).alias("err_status"),
            F.max(F.when(F.col("is_landing"), ~F.col("token_ok"))).alias("token_fail"),
            F.max(F.when(F.col("is_landing"), F.col("scraped_at"))).alias("landing_scraped_at"),
            F.max("base_url").alias("base_url"),
            F.count("*").alias("n_pages"),
        ).withColumn(
            "early_reason",
            F.when(~F.col("known"), F.lit("unknown_branch"))
            .when(F.col("n_landing") == 0, F.lit("no_landing"))
            .when(F.col("err_status").isNotNull(), F.lit("http_error"))
            .when(F.col("token_fail"), F.lit("branch_token")),
        )

    def _cards_of_days(self, days: DataFrame) -> DataFrame:
        landing = self.parsed().where("is_landing").join(days, DAY, "left_semi")
        cards = landing.select(*DAY, F.explode("cards").alias("c")).where("c.has_link")
        cards = cards.withColumn("menu_slug", slug_of(F.col("c.href"))).where(F.col("menu_slug").isin(TARGET_SLUGS))
        last = cards.groupBy(*MENU).agg(F.max(F.struct(F.col("c.card_pos").alias("pos"), F.col("c").alias("c"))).alias("l"))
        c = F.col("l.c")
        return last.select(
            *MENU,
            c["prd_id"].try_cast("bigint").alias("menu_id"),
            F.when(c["h6_text"].isNotNull(), c["h6_text"]).otherwise(F.coalesce(c["title"], F.lit(""))).alias("menu_name"),
            F.coalesce(c["p_text"], F.lit("")).alias("menu_description"),
            parse_price(c["card_text"]).alias("menu_base_price"),
        )

    def candidate_cards(self) -> DataFrame:
        """Target cards of DAYs that pass the first four tests."""
        days = self.day_checks().where(F.col("early_reason").isNull()).select(*DAY)
        return self._cards_of_days(days)

    def quarantine(self) -> DataFrame:
        return self._keep("quarantine", self._quarantine)

    def _quarantine(self) -> DataFrame:
        checks = self.day_checks()
        products = self.parsed().where(~F.col("is_landing")).select(*MENU)
        missing = self.candidate_cards().select(*MENU).join(products, MENU, "left_anti").groupBy(*DAY).agg(
            F.min("menu_slug").alias("missing_slug"))
        joined = checks.join(missing, DAY, "left")
        reason = F.coalesce(F.col("early_reason"), F.when(F.col("missing_slug").isNotNull(), F.lit("missing_product_page")))
        detail = F.when(reason == "http_error", F.col("err_status").cast("string")).when(
            reason == "missing_product_page", F.col("missing_slug"))
        return joined.where(reason.isNotNull()).select(
            *DAY, reason.alias("reason"), detail.alias("reason_detail"), F.col("n_pages").cast("bigint"))

    def accepted_days(self) -> DataFrame:
        return self._memo.setdefault("accepted_days", self._accepted_days())

    def _accepted_days(self) -> DataFrame:
        return self.day_checks().select(*DAY, "landing_scraped_at", "base_url").join(
            self.quarantine().select(*DAY), DAY, "left_anti")

    def menu_cards(self) -> DataFrame:
        return self.candidate_cards()

    # -- product pages -----------------------------------------------------------------
    def _accepted_products(self) -> DataFrame:
        products = self.parsed().where(~F.col("is_landing")).join(self.accepted_days().select(*DAY), DAY, "left_semi")
        return products.withColumn(
            "on_product", F.col("final_url").contains(F.concat(F.lit("/product/"), F.col("menu_slug"))))

    def option_groups(self) -> DataFrame:
        pages = self._accepted_products().where("on_product")
        groups = pages.select(*MENU, F.explode("groups").alias("g")).where(F.col("g.group_name") != BREAD_GROUP)
        g = F.col("g")
        return groups.select(
            *MENU, g["group_index"].alias("group_index"), g["group_name"].alias("group_name"),
            g["group_rule"].alias("group_rule"), parse_choose(g["choose_raw"]).alias("group_choose"),
            g["group_required"].alias("group_required"), F.size(g["options"]).cast("bigint").alias("n_options"),
        )

    def menu_options(self) -> DataFrame:
        pages = self._accepted_products().where("on_product")
        groups = pages.select(*MENU, F.explode("groups").alias("g")).where(F.col("g.group_name") != BREAD_GROUP)
        options = groups.select(*MENU, F.col("g.group_index").alias("group_index"), F.explode("g.options").alias("o"))
        o = F.col("o")
        return options.select(
            *MENU, "group_index", o["option_pos"].alias("option_pos"), o["option_id"].alias("option_id"),
            o["option_name"].alias("option_name"), o["option_type"].alias("option_type"),
            parse_surcharge(o["price_raw"]).alias("option_extra_price"),
        )

    def _menus(self) -> DataFrame:
        """Accepted target cards with their product page's kept groups and outcome."""
        cards = self._cards_of_days(self.accepted_days().select(*DAY))
        products = self._accepted_products().select(*MENU, "on_product", "groups")
        joined = cards.join(products, MENU, "left")
        kept = F.filter(F.coalesce("groups", F.array()), lambda g: g["group_name"] != BREAD_GROUP)
        n_groups = F.size(kept)
        n_opts = F.aggregate(kept, F.lit(0).cast("bigint"), lambda acc, g: acc + F.size(g["options"]))
        on_product = F.coalesce(F.col("on_product"), F.lit(False))
        outcome = (
            F.when(~on_product, F.lit("redirected"))
            .when(n_groups == 0, F.lit("no_groups"))
            .when(n_opts == 0, F.lit("empty_groups"))
            .otherwise(F.lit("options"))
        )
        return joined.select(
            *MENU, "menu_id", "menu_name", "menu_description", "menu_base_price",
            (on_product & (n_groups > 0)).alias("is_available"), outcome.alias("outcome"),
            F.when(on_product, n_opts).otherwise(F.lit(0)).cast("bigint").alias("n_option_rows"),
            F.when(on_product, kept).alias("kept"),
        )

    def menu_availability(self) -> DataFrame:
        return self._menus().select(*MENU, "is_available", "outcome", "n_option_rows")

    def snapshot(self) -> DataFrame:
        """The snapshot rows of every accepted DAY, in the stored column order."""
        menus = self._menus().join(self.accepted_days(), DAY)
        null_row = F.struct(
            F.lit(None).cast("bigint").alias("group_index"), F.lit(None).cast("string").alias("group_name"),
            F.lit(None).cast("string").alias("group_rule"), F.lit(None).cast("bigint").alias("group_choose"),
            F.lit(None).cast("boolean").alias("group_required"), F.lit(None).cast("string").alias("option_id"),
            F.lit(None).cast("string").alias("option_name"), F.lit(None).cast("string").alias("option_type"),
            F.lit(None).cast("double").alias("option_extra_price"),
        )

        def option_rows(g):
            return F.transform(g["options"], lambda o: F.struct(
                g["group_index"].alias("group_index"), g["group_name"].alias("group_name"),
                g["group_rule"].alias("group_rule"), parse_choose(g["choose_raw"]).alias("group_choose"),
                g["group_required"].alias("group_required"), o["option_id"].alias("option_id"),
                o["option_name"].alias("option_name"), o["option_type"].alias("option_type"),
                parse_surcharge(o["price_raw"]).alias("option_extra_price"),
            ))

        rows = (
            F.when(F.col("outcome") == "options", F.flatten(F.transform("kept", option_rows)))
            .when(F.col("outcome").isin("redirected", "no_groups"), F.array(null_row))
            .otherwise(F.array().cast(F.ArrayType(null_row_type())))
        )
        exploded = menus.select(
            *MENU, "menu_id", "menu_name", "menu_description", "menu_base_price",
            product_url(F.col("base_url"), F.col("menu_slug")).alias("menu_url"),
            (F.col("outcome") == "options").alias("is_available"),
            F.col("landing_scraped_at").alias("scraped_at"),
            F.explode(rows).alias("r"),
        )
        return exploded.select(*[F.col(f"r.{c}").alias(c) if c in ROW_FIELDS else F.col(c) for c in MENU_COLUMNS])


ROW_FIELDS = ["group_index", "group_name", "group_rule", "group_choose", "group_required",
              "option_id", "option_name", "option_type", "option_extra_price"]


def null_row_type():
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField("group_index", T.LongType()), T.StructField("group_name", T.StringType()),
        T.StructField("group_rule", T.StringType()), T.StructField("group_choose", T.LongType()),
        T.StructField("group_required", T.BooleanType()), T.StructField("option_id", T.StringType()),
        T.StructField("option_name", T.StringType()), T.StructField("option_type", T.StringType()),
        T.StructField("option_extra_price", T.DoubleType()),
    ])


def snapshot_checks() -> list[Check]:
    """The checks a snapshot must pass before it reaches the stored table."""
    return column_checks(["menu_date", "menu_id", "menu_slug"], {"menu_slug": TARGET_SLUGS})


def refresh(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The whole menus table after merging: stored rows of DAYs the snapshot does not
    produce, plus every snapshot row."""
    produced = snapshot.select(*DAY).distinct()
    kept = stored.join(produced, DAY, "left_anti")
    return kept.unionByName(snapshot.select(*MENU_COLUMNS))


def refreshed_dates(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The complete new contents of every menu_date the snapshot touches (for a partition
    rewrite): snapshot rows plus the stored rows of other branches on those dates."""
    from tabldot.sources.tables import date_list, on_dates

    produced = snapshot.select(*DAY).distinct()
    others = on_dates(stored, date_list(produced)).join(produced, DAY, "left_anti")
    return others.select(*MENU_COLUMNS).unionByName(snapshot.select(*MENU_COLUMNS))


def recapture_changes(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """What ``snapshot`` would change in each stored menu of the branch days that both hold.

    An option counts once however often its row repeats; only available rows offer options.
    """
    old = stored.join(snapshot.select(*DAY).distinct(), DAY, "left_semi")
    new = snapshot.join(stored.select(*DAY).distinct(), DAY, "left_semi")
    rows = old.withColumn("_side", F.lit("old")).unionByName(new.withColumn("_side", F.lit("new")), True)
    available = F.coalesce(F.col("is_available"), F.lit(False))
    facts = {"available": available, "price": F.col("menu_base_price"),
             "extra": F.when(available, F.col("option_extra_price"))}
    options = rows.groupBy(*MENU, "group_name", "option_id", "option_name").agg(*[
        F.max(F.when(F.col("_side") == side, value)).alias(f"{side}_{name}")
        for side in ("old", "new") for name, value in (facts | {"option": available}).items()
    ])
    had, has = (F.coalesce(F.col(f"{side}_option"), F.lit(False)) for side in ("old", "new"))
    return options.groupBy(*MENU).agg(
        *[F.max(f"{side}_{name}").alias(f"{side}_{name}") for name in ("available", "price") for side in ("old", "new")],
        F.count_if(had & has).alias("n_kept"), F.count_if(~had & has).alias("n_added"),
        F.count_if(had & ~has).alias("n_removed"),
        F.count_if(had & has & ~F.col("old_extra").eqNullSafe(F.col("new_extra"))).alias("n_repriced"),
    )
