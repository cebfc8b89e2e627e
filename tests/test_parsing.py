"""Page parsing and the number formats found on the ordering site.

The pages below are made up for the test, shaped like the ordering site's markup.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabldot import jobs
from tabldot.functions.parsing import parse_choose, parse_price, parse_surcharge, slug_of
from tabldot.operators.html_pages import PageReader
from tabldot.plans import captures as cap
from tabldot.sources import schemas, tables

LANDING = """<header>Branch 0</header>
<div class="col food-item">
  <a data-prd-id="101" href="/product/online-ozel-menu/" title="Fallback"></a>
  <h6 class="search-el">Online Özel Menü</h6><p>Ana yemek ve yan ürün</p><b>275,00 ₺</b>
</div>"""

PRODUCT = """<div class="modifierGrupModifierList" data-choose="1">
  <h4 class="divider-h4">Ana Yemek Seçimi</h4><span>(1 Adet seçiniz)</span>
  <div class="required-div"></div>
  <label class="modifier-option"><input type="radio" value="1-1" data-price="12.5">
    <span class="custom-control-description">İzmir Köfte</span></label>
</div>"""


def test_landing_card_fields():
    page = PageReader(LANDING)
    (card,) = page.cards()
    assert card["prd_id"] == "101" and card["href"] == "/product/online-ozel-menu/"
    assert card["h6_text"] == "Online Özel Menü" and card["p_text"] == "Ana yemek ve yan ürün"
    assert card["card_text"] == "Online Özel Menü Ana yemek ve yan ürün 275,00 ₺"


def test_card_without_h6_or_with_empty_h6():
    page = PageReader('<div class="food-item"><a data-prd-id="7" href="/product/x" title=" T "></a></div>'
                             '<div class="food-item"><a data-prd-id="8" href="/product/y"></a><h6 class="search-el"></h6></div>')
    first, second = page.cards()
    assert first["h6_text"] is None and first["title"] == "T"
    assert second["h6_text"] == ""


def test_group_fields_and_bread_numbering():
    html = ("<div class='modifierGrupModifierList' data-choose='x'><h4 class='divider-h4'>Ana Yemek Seçimi</h4>"
            "<label class='modifier-option'><input value='a' data-price='5'><span class='custom-control-description'>"
            "<b>Etli</b> Sarma</span></label><label class='modifier-option'>no input</label></div>"
            "<div class='modifierGrupModifierList'><h4 class='divider-h4'>Ekmek Seçimi</h4><span>r2</span></div>"
            "<div class='modifierGrupModifierList' data-choose='2'><h4 class='divider-h4'>Yan Ürün Seçimi</h4>"
            "<span>r3</span><label class='modifier-option'><input type='radio' value='b'>"
            "<span class='custom-control-description'>  Pilav  </span></label></div>")
    groups = PageReader(html).groups()
    assert [g["group_index"] for g in groups] == [1, 2, 3]
    main = groups[0]
    # No span of its own: the rule is the next span in the page (inside the option).
    assert main["group_rule"] == "EtliSarma"
    assert main["options"] == [{"option_pos": 1, "option_id": "a", "option_type": "", "price_raw": "5",
                                "option_name": "EtliSarma"}]
    assert groups[2]["options"][0]["option_name"] == "Pilav" and groups[2]["choose_raw"] == "2"


def test_unclosed_label_keeps_each_option():
    html = ("<div class='modifierGrupModifierList'><h4 class='divider-h4'>Ana Yemek Seçimi</h4>"
            "<label class='modifier-option'><input value='a'><span class='custom-control-description'>A</span>"
            "<label class='modifier-option'><input value='b'><span class='custom-control-description'>B</span>"
            "</div>")
    (group,) = PageReader(html).groups()
    assert [(o["option_id"], o["option_name"]) for o in group["options"]] == [("a", "A"), ("b", "B")]


@pytest.mark.parametrize("text,expected", [
    ("275 ₺", 275.0), ("275₺", 275.0), ("275 ₺", 275.0), ("275,50 ₺", 275.5), ("1.234 ₺", 1234.0),
    ("1.234,56 ₺", 234.56), ("12.50 ₺", 1250.0), ("300 ₺ 275 ₺", 300.0), ("₺275", None), ("275 TL", None),
    ("", None), (None, None),
])
def test_price_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_price(F.col("t"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("raw,expected", [(None, 0.0), ("", 0.0), ("12,5", 0.0), ("12.5", 12.5), ("1e1", 10.0),
                                          ("5d", 0.0), ("1_0", 0.0), (" 7 ", 7.0)])
def test_surcharge(spark, raw, expected):
    assert spark.createDataFrame([(raw,)], "r string").select(parse_surcharge(F.col("r"))).first()[0] == expected


@pytest.mark.parametrize("raw,expected", [(None, 1), ("x", 1), ("-1", 1), ("0", 0), ("2", 2)])
def test_choose(spark, raw, expected):
    assert spark.createDataFrame([(raw,)], "r string").select(parse_choose(F.col("r"))).first()[0] == expected


@pytest.mark.parametrize("href,slug", [("/product/a-menu/", "a-menu"), ("/product/a-menu?x=1", "a-menu?x=1"),
                                       ("https://s.example/product/b", "b"), (None, "")])
def test_slug(spark, href, slug):
    assert spark.createDataFrame([(href,)], "h string").select(slug_of(F.col("h"))).first()[0] == slug


def _captures(spark, pages):
    day = dt.date(2026, 7, 1)
    at = dt.datetime(2026, 7, 1, 8, 0)
    rows = [(1, day, slug, url, status, html, at) for slug, url, status, html in pages]
    return spark.createDataFrame(rows, schemas.PAGE_CAPTURES)


def _branches(spark):
    return spark.createDataFrame([(1, "B", "Branch 0", "https://s.example/", None)], schemas.BRANCHES)


def test_round_trip_snapshot(spark):
    """A landing page plus its product page become the expected snapshot row; a second
    target card whose product page redirected becomes a marker row."""
    landing = LANDING + ('<div class="food-item"><a data-prd-id="102" href="/product/etli-yemek-menu">'
                         '</a><h6 class="search-el">Etli</h6><b>300 ₺</b></div>')
    captures = _captures(spark, [
        (None, "https://s.example/", 200, landing),
        ("online-ozel-menu", "https://s.example/product/online-ozel-menu", 200, PRODUCT),
        ("etli-yemek-menu", "https://s.example/", 200, landing),
    ])
    run = cap.CaptureRun(captures, _branches(spark))
    rows = sorted(run.snapshot().collect(), key=lambda r: r.menu_slug)
    assert len(rows) == 2
    marker, option = rows
    assert marker.menu_slug == "etli-yemek-menu" and marker.is_available is False and marker.option_id is None
    assert marker.menu_url == "https://s.example/product/etli-yemek-menu"
    assert (option.menu_id, option.menu_base_price, option.group_index, option.group_choose) == (101, 275.0, 1, 1)
    assert (option.group_required, option.option_id, option.option_extra_price) == (True, "1-1", 12.5)
    assert option.option_name == "İzmir Köfte" and option.group_rule == "(1 Adet seçiniz)"


def test_pages_of_unknown_status_are_read(spark):
    captures = _captures(spark, [
        (None, "https://s.example/", None, LANDING),
        ("online-ozel-menu", "https://s.example/product/online-ozel-menu", None, PRODUCT),
    ])
    (row,) = cap.CaptureRun(captures, _branches(spark)).snapshot().collect()
    assert (row.menu_id, row.option_id) == (101, "1-1")


def test_day_without_token_is_quarantined(spark):
    captures = _captures(spark, [(None, "https://s.example/", 200, LANDING.replace("Branch 0", "Other"))])
    run = cap.CaptureRun(captures, _branches(spark))
    (row,) = run.quarantine().collect()
    assert row.reason == "branch_token" and run.snapshot().count() == 0


def test_missing_product_page_is_quarantined(spark):
    captures = _captures(spark, [(None, "https://s.example/", 200, LANDING)])
    (row,) = cap.CaptureRun(captures, _branches(spark)).quarantine().collect()
    assert (row.reason, row.reason_detail, row.n_pages) == ("missing_product_page", "online-ozel-menu", 1)


def test_tied_captures_keep_the_greater_html(spark):
    """Three different product pages share scraped_at, status and final_url; the page with
    the greatest html wins, whatever order their digests take."""
    names = ["Ayran Köfte", "İzmir Köfte", "Zeytin Köfte"]
    url = "https://s.example/product/online-ozel-menu"
    pages = [(None, "https://s.example/", 200, LANDING)]
    pages += [("online-ozel-menu", url, 200, PRODUCT.replace("İzmir Köfte", n)) for n in names]
    run = cap.CaptureRun(_captures(spark, pages), _branches(spark))
    greatest = max(names, key=lambda n: PRODUCT.replace("İzmir Köfte", n))
    (row,) = run.snapshot().select("option_name").collect()
    assert row.option_name == greatest == "İzmir Köfte"


@pytest.mark.parametrize("url", ["https://s.example/product/online-ozel-menu", None])
def test_tied_pages_settle_on_the_greater_html_with_or_without_url(spark, url):
    """The tie is settled on full html even when part of the winning key is NULL."""
    names = ["Zeytin Köfte", "Ayran Köfte"]
    pages = [("online-ozel-menu", url, 200, PRODUCT.replace("İzmir Köfte", n)) for n in names]
    pages.append(("online-ozel-menu", url, 200, PRODUCT.replace("İzmir Köfte", "Ayran Köfte")))
    (row,) = cap.latest_parsed(_captures(spark, pages), _branches(spark)).collect()
    assert row.final_url == url and row.groups[0].options[0].option_name == "Zeytin Köfte"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_parse_matches_parsing_the_latest_pages(spark, data_dir, scale):
    """Parsing every capture then choosing per page equals choosing then parsing."""
    root = f"{data_dir}/{scale}"
    captures = tables.read_table(spark, root, "page_captures")
    branches = tables.read_table(spark, root, "branches")
    direct = cap.parse(cap.validated(cap.latest_pages(captures), branches))
    chosen = cap.latest_parsed(captures, branches).select(*direct.columns)
    assert direct.exceptAll(chosen).count() == 0 and chosen.exceptAll(direct).count() == 0


def test_repeated_attributes_and_nested_parts():
    html = ("<div class='modifierGrupModifierList' data-choose='1' data-choose='2'><h4 class='divider-h4'>Ana</h4>"
            "<label class='modifier-option'><label class='modifier-option'><input value='x'>"
            "<i class='custom-control-description'>In<script>no text</script>ner</i></div><p>after<span>rule</span>")
    (group,) = PageReader(html).groups()
    assert group["choose_raw"] == "1" and group["group_rule"] == "rule"
    # The unclosed outer option holds the inner one's input too.
    assert [(o["option_id"], o["option_name"]) for o in group["options"]] == [("x", "Inner")] * 2


def test_cards_on_one_page_keep_their_own_fields():
    html = ("<div class='food-item'><p>one</p><a data-prd-id='1' href='/a'></a></div>"
            "<div class='food-item'><a href='/b'></a>price<style>x</style> 5 ₺</div></div></b>")
    first, second = PageReader(html).cards()
    assert (first["p_text"], first["prd_id"], first["title"]) == ("one", "1", "")
    assert second["has_link"] is False and second["href"] is None and second["card_text"] == "price 5 ₺"


def test_large_batches_are_handed_on_in_parts():
    import pyarrow as pa

    from tabldot.operators.html_pages import PAGES_AT_ONCE, parse_pages

    html = '<div class="food-item"><a data-prd-id="1" href="/product/a">A</a></div><div class="modifierGrupModifierList"></div>'
    n = 3 * PAGES_AT_ONCE + 1
    rows = pa.RecordBatch.from_pydict({
        "branch_id": list(range(n)), "menu_slug": [None if i % 2 else "a" for i in range(n)], "html": [*[html] * (n - 1), None]})
    parts = list(parse_pages(iter([rows])))
    assert [part.num_rows for part in parts] == [PAGES_AT_ONCE] * 3 + [1]
    found = pa.Table.from_batches(parts).to_pylist()
    assert [r["branch_id"] for r in found] == list(range(n))
    assert all((len(r["cards"]), len(r["groups"])) == ((1, 0) if r["menu_slug"] is None else (0, 1)) for r in found[:-1])
    assert found[-1]["cards"] == found[-1]["groups"] == []


def test_workers_get_captures_in_batches_of_16_mb(spark, data_dir):
    """Also in a session that was built with Spark's own, larger batches."""
    import pyarrow as pa

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    jobs.menu_cards(spark, f"{data_dir}/sf0.001")
    pages = spark.range(0, 48, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("html"))
    found = [row.n for row in pages.mapInArrow(sizes, "n bigint").collect()]
    assert sum(found) >= 48 << 20 and max(found) <= 18 << 20
