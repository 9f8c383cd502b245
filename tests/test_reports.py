"""Reports on a small hand-built event set whose results are worked out by hand."""

import datetime as dt

import pytest

from sessionlens.config import ReportConfig
from sessionlens.operators import channels, pages, registration, sessions
from sessionlens.plans import funnels
from tests.events import event, frame, item, param

AS_OF = dt.date(2025, 12, 10)
D1, D2 = "20251201", "20251202"
PDP = "https://www.northtrail.example/categories/cat-1/brand1-kit/"
M1 = param("market_id", s="m1")
U1 = dict(user="1.1", source="search", medium="organic", campaign="c1")
U2 = dict(user="2.2")


@pytest.fixture(scope="module")
def ten_events(spark):
    rows = [
        event(D1, "session_start", sid=100, params=[M1], **U1),
        event(D1, "page_view", sid=100, url=PDP + "?utm=1", params=[M1], **U1),
        event(D2, "view_item", sid=100, url=PDP, params=[M1], items=[item(sku=9)], **U1),
        event(D2, "add_to_cart", sid=100, url="https://www.northtrail.example/cart/", params=[M1],
              items=[item(sku=10)], **U1),
        event(D2, "purchase", sid=100, url="https://www.northtrail.example/checkout/",
              params=[M1, param("value", d=25.0)], transaction="T1", **U1),
        event(D1, "session_start", sid=200, params=[M1], **U1),
        event(D1, "registration_step", sid=200, params=[M1, param("registration_step", s=" PageView ")], **U1),
        event(D1, "page_view", sid=None, url="https://www.northtrail.example/search/", params=[M1], **U2),
        event(D1, "session_start", sid=300, params=[M1], **U2),
        event(D1, "purchase", sid=300, url="https://www.northtrail.example/checkout/",
              params=[M1, param("value", i=40)], transaction="(not set)", **U2),
    ]
    return frame(spark, rows)


@pytest.fixture(scope="module")
def rules(spark):
    # overlapping rules, as channel tables have
    return spark.createDataFrame(
        [
            ("^organic$", ".*", "Organic"),
            ("^cpc$", ".*", "Paid"),
            ("cpc", "^search$", "Paid"),
            ("none", "direct", "Direct"),
            ("^unknown$", "^unknown$", "Unassigned"),
            ("^sms$", None, "SMS"),
        ],
        "medium_pattern string, source_pattern string, channel_group string",
    )


@pytest.fixture(scope="module")
def taxonomy(spark):
    brands = spark.createDataFrame(
        [(1, "brand0", "Brand 0"), (2, "brand1", "Brand 1"), (3, "brand2", "Brand 2")],
        "rule_order int, url_token string, brand_label string",
    )
    labels = spark.createDataFrame(
        [("cat-0", "Category 0", "Group A"), ("cat-1", "Category 1", "Group A")],
        "slug string, label string, master_group string",
    )
    return brands, labels


@pytest.fixture(scope="module")
def facts(ten_events):
    return sessions.session_facts(ten_events, ReportConfig(as_of=AS_OF)).cache()


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_session_facts(facts):
    rows = _by(facts.collect(), "date", "session_id")
    assert len(rows) == 4
    d1, d2 = dt.date(2025, 12, 1), dt.date(2025, 12, 2)
    first = rows[(d1, "1.1100")]
    assert first["item_sku"] == "9" and first["is_pdp"] and not first["has_atc"]
    assert first["is_logged_in_session"] is None
    second = rows[(d2, "1.1100")]
    assert second["item_sku"] == "9" and second["has_atc"] and second["has_purchase"]
    assert not second["has_checkout"]
    assert rows[(d1, None)]["is_search"]
    assert rows[(d1, "2.2300")]["has_purchase"] is False


def test_facts_ignore_repeated_rows(spark, ten_events, facts):
    doubled = ten_events.unionAll(ten_events)
    again = sessions.session_facts(doubled, ReportConfig(as_of=AS_OF))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, facts.collect()), key=str)


def test_wide_kpis(facts):
    rows = _by(funnels.funnel_kpis_wide(facts).collect(), "date", "item_sku")
    d1, d2 = dt.date(2025, 12, 1), dt.date(2025, 12, 2)
    assert rows[(d1, "9")]["pdp_sessions"] == 1 and rows[(d1, "9")]["pdp_atc_sessions"] == 0
    not_set = rows[(d1, "(not set)")]
    assert not_set["overall_sessions"] == 1 and not_set["search_sessions"] == 0 and not_set["search_users"] == 1
    assert rows[(d2, "9")]["overall_purchase_sessions"] == 1 and rows[(d2, "9")]["overall_checkout_sessions"] == 0


def test_channel_ecommerce(ten_events, facts, rules):
    report = channels.channel_ecommerce(ten_events, facts, rules, ReportConfig(as_of=AS_OF)).collect()
    rows = _by(report, "date", "market_id", "channel_group")
    d1, d2 = dt.date(2025, 12, 1), dt.date(2025, 12, 2)
    assert len(report) == 4
    assert rows[(d1, "m1", "Organic")]["users"] == 1 and rows[(d1, "m1", "Organic")]["revenue"] == 0.0
    assert rows[(d1, "(not set)", "Organic")]["users"] == 1
    other = rows[(d1, "m1", "Other")]
    assert other["purchase_users"] == 1 and other["revenue"] == 0.0 and other["source"] == "unknown"
    assert rows[(d2, "m1", "Organic")]["purchase_users"] == 1 and rows[(d2, "m1", "Organic")]["revenue"] == 25.0


def test_rule_fan_out_doubles_revenue_not_users(spark, rules):
    # a made-up paid-search purchase matched by two rules with one label
    events = frame(
        spark,
        [event(D1, "purchase", sid=1, user="9.9", source="Search", medium="CPC",
               params=[param("value", d=10.0)], transaction="T9")],
    )
    report = channels.channel_ecommerce_standalone(events, rules, ReportConfig(as_of=AS_OF)).collect()
    assert [(r["channel_group"], r["users"], r["purchase_users"], r["revenue"]) for r in report] == [
        ("Paid", 1, 1, 20.0)
    ]


def test_registration_funnel(ten_events, facts, rules):
    report = registration.registration_funnel(ten_events, facts, rules, ReportConfig(as_of=AS_OF)).collect()
    rows = _by(report, "date", "market_id", "channel_group")
    d1, d2 = dt.date(2025, 12, 1), dt.date(2025, 12, 2)
    assert len(report) == 4
    assert (rows[(d1, "m1", "Organic")]["sessions"], rows[(d1, "m1", "Organic")]["session_start_events"]) == (1, 2)
    not_set = rows[(d1, "(not set)", "Organic")]
    assert (not_set["session_start_events"], not_set["sessions_with_form_start"]) == (2, 1)
    unassigned = rows[(d1, "m1", "Unassigned")]
    assert (unassigned["sessions"], unassigned["session_start_events"]) == (1, 0)
    assert (rows[(d2, "m1", "Organic")]["sessions"], rows[(d2, "m1", "Organic")]["session_start_events"]) == (1, 0)


def test_registration_flags_cross_midnight(spark, rules):
    rows = [
        event(D1, "page_view", sid=5, user="3.3", source="a", medium="b"),
        event(D2, "registration_step", sid=5, user="3.3", source="a", medium="b",
              params=[param("registration_step", s="registration_complete")]),
    ]
    events = frame(spark, rows)
    config = ReportConfig(as_of=AS_OF)
    facts = sessions.session_facts(events, config)
    report = registration.registration_funnel(events, facts, rules, config).collect()
    assert sorted((r["date"].day, r["sessions_with_registration_complete"]) for r in report) == [(1, 1), (2, 1)]


def test_product_pages(ten_events, facts, taxonomy):
    brands, labels = taxonomy
    report = pages.product_pages(ten_events, facts, brands, labels, ReportConfig(as_of=AS_OF)).collect()
    rows = _by(report, "page_location")
    assert len(report) == 2
    pdp = rows[(PDP + "?utm=1",)]
    assert (pdp["PDP_Brand"], pdp["page_type"], pdp["category_lookup"], pdp["master_category"]) == (
        "Brand 1", "?utm=1", "Category 1", "Group A")
    assert (pdp["total_sessions_on_page"], pdp["total_page_views"], pdp["sessions_that_added_to_cart"]) == (1, 1, 1)
    search = rows[("https://www.northtrail.example/search/",)]
    assert search["market_id"] == "(not set)"
    assert (search["total_sessions_on_page"], search["total_page_views"], search["sessions_that_added_to_cart"]) == (0, 1, 0)


def test_null_and_not_set_titles_merge(spark, taxonomy):
    brands, labels = taxonomy
    url = "https://www.northtrail.example/blog/"
    rows = [
        event(D1, "page_view", sid=1, url=url),
        event(D1, "page_view", sid=1, url=url, params=[param("page_title", s="(not set)")]),
    ]
    events = frame(spark, rows)
    config = ReportConfig(as_of=AS_OF)
    report = pages.product_pages(events, sessions.session_facts(events, config), brands, labels, config).collect()
    assert [(r["page_title"], r["total_page_views"], r["total_sessions_on_page"]) for r in report] == [
        ("(not set)", 2, 1)
    ]


def test_intraday_shards_are_outside_every_range(spark):
    rows = [event(D1, "page_view", sid=1, shard="intraday_20251201"), event(D1, "page_view", sid=2)]
    facts = sessions.session_facts(frame(spark, rows), ReportConfig(as_of=AS_OF)).collect()
    assert [r["session_id"] for r in facts] == ["1.12"]


def test_string_sku_and_int_login_are_not_converted(spark):
    rows = [
        event(D1, "view_item", sid=1, items=[item(sku_str="77", category="c")],
              params=[param("logged_in_status", s="True")]),
    ]
    fact = sessions.session_facts(frame(spark, rows), ReportConfig(as_of=AS_OF)).first()
    assert fact["item_sku"] is None and fact["product_class"] == "c"
    assert fact["is_logged_in_session"] is False


def test_conversion_rates(facts):
    rows = _by(funnels.funnel_conversion_rates(funnels.funnel_kpis_wide(facts)).collect(), "date", "segment")
    d1, d2 = dt.date(2025, 12, 1), dt.date(2025, 12, 2)
    assert (rows[(d1, "overall")]["sessions"], rows[(d1, "overall")]["atc_rate"]) == (2, 0.0)
    second = rows[(d2, "overall")]
    assert (second["sessions"], second["atc_rate"], second["checkout_rate"], second["purchase_rate"]) == (1, 1.0, 0.0, 1.0)
    assert rows[(d1, "pdp")]["sessions"] == 1
    assert rows[(d1, "logged_in")]["sessions"] == 0 and rows[(d1, "logged_in")]["purchase_rate"] is None


SEARCH = "https://www.northtrail.example/search/"


def test_page_reports_without_facts(ten_events, taxonomy):
    config, day = ReportConfig(as_of=AS_OF), dt.date(2025, 12, 1)
    alone = pages.product_pages_standalone(ten_events, *taxonomy, config)
    assert {tuple(r) for r in alone.collect()} == {
        (day, "m1", None, "Brand 1", "Category 1", "Group A", "?utm=1", PDP + "?utm=1", 1, 1, 1),
        (day, "m1", None, None, "Other", "Non-Category Page", "Other", SEARCH, 0, 1, 0),
    }
    brands = pages.brand_page_performance(ten_events, *taxonomy, config)
    assert {tuple(r) for r in brands.collect()} == {
        (day, "Brand 1", "Group A", 1, 1, 1),
        (day, None, "Non-Category Page", 1, 0, 0),
    }


def test_views_of_cart_sessions(ten_events):
    day = dt.date(2025, 12, 1)
    assert {tuple(r) for r in pages.mark_cart_sessions(ten_events, ReportConfig(as_of=AS_OF)).collect()} == {
        (day, "1.1", "1.1100", "page_view", PDP + "?utm=1", True),
        (day, "2.2", None, "page_view", SEARCH, False),
    }


DAY1, DAY2 = dt.date(2025, 12, 1), dt.date(2025, 12, 2)
CHECKOUT = "https://www.northtrail.example/checkout/"


def _set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_steps_of_the_registration_report(ten_events):
    config = ReportConfig(as_of=AS_OF)
    assert _set(registration.traffic_sessions(ten_events, config)) == {
        (DAY1, "search", "organic", "c1", "1.1", "100", "1.1100", 0),
        (DAY2, "search", "organic", "c1", "1.1", "100", "1.1100", 0),
        (DAY1, "search", "organic", "c1", "1.1", "200", "1.1200", 0),
        (DAY1, "unknown", "unknown", "unknown", "2.2", "300", "2.2300", 0),
    }
    assert _set(registration.session_start_counts(ten_events, config)) == {
        (DAY1, "search", "organic", "c1", "1.1", 2),
        (DAY1, None, None, None, "2.2", 1),
    }
    assert _set(registration.registration_step_flags(ten_events, config)) == {
        ("1.1", "200", True, False, False, False, False, False, False)
    }


def test_engaged_sessions_and_customer_answers(spark):
    step = lambda s, a=None: [param("registration_step", s=s), *([param("registration_existing_cust", s=a)] if a else [])]
    rows = [
        event(D1, sid=1, params=[param("session_engaged", s="0")]),
        event(D1, sid=1, params=[param("session_engaged", s="1")]),
        event(D1, sid=2, params=[param("session_engaged", i=1)]),
        event(D1, "registration_step", sid=1, params=step("Existing Customer", "CUSTOMER - TRUE ")),
        event(D2, "registration_step", sid=1, params=step("registration_complete")),
        event(D1, "registration_step", sid=2, params=step("existing customer")),
        event(D1, "registration_step", sid=3),
    ]
    events, config = frame(spark, rows), ReportConfig(as_of=AS_OF)
    engaged = {(r["date"], r["ga_session_id"]): r["is_engaged_session"] for r in registration.traffic_sessions(events, config).collect()}
    assert engaged == {(DAY1, "1"): 1, (DAY2, "1"): 0, (DAY1, "2"): 0, (DAY1, "3"): 0}
    flags = {r["ga_session_id"]: tuple(r)[2:] for r in registration.registration_step_flags(events, config).collect()}
    assert flags["1"] == (False, False, False, True, True, True, False)
    assert flags["2"] == (False, False, False, False, False, None, None)
    assert flags["3"][:3] == (None, None, None)


def test_segments_of_sessions(facts):
    assert _set(sessions.unpivot_segments(facts)) == {
        (DAY1, "1.1", "1.1100", "1. Overall"),
        (DAY1, "1.1", "1.1100", "4. Product"),
        (DAY2, "1.1", "1.1100", "1. Overall"),
        (DAY2, "1.1", "1.1100", "4. Product"),
        (DAY1, "2.2", None, "1. Overall"),
        (DAY1, "2.2", None, "2. Search"),
        (DAY1, "2.2", "2.2300", "1. Overall"),
    }


def test_dimensions_are_not_enriched(ten_events, facts):
    skus = lambda df: {(r["date"], r["session_id"]): r["item_sku"] for r in df.collect()}
    plain = {(DAY1, "1.1100"): None, (DAY2, "1.1100"): "9", (DAY1, None): None, (DAY1, "2.2300"): None}
    assert skus(sessions.session_dimensions(ten_events, ReportConfig(as_of=AS_OF))) == plain
    assert skus(facts) == plain | {(DAY1, "1.1100"): "9"}


def test_tall_funnel(ten_events):
    tall = funnels.funnel_kpis_tall(ten_events, ReportConfig(as_of=AS_OF, start=D1))
    none = "(not set)"
    head = lambda day, sku, segment, url: (day, "m1", none, none, none, none, none, sku, segment, "false", none, url)
    bought = (1, 1, 1, 0, 1, 0, 1)  # users, sessions, item view, list view, cart, checkout, purchase
    assert _set(tall) == {
        head(DAY1, "9", "1. Overall", PDP + "?utm=1") + (1, 1, 0, 0, 0, 0, 0),
        head(DAY1, "9", "4. Product", PDP + "?utm=1") + (1, 1, 0, 0, 0, 0, 0),
        head(DAY2, "9", "1. Overall", CHECKOUT) + bought,
        head(DAY2, "9", "4. Product", CHECKOUT) + bought,
        head(DAY1, none, "1. Overall", SEARCH) + (1, 0, 0, 0, 0, 0, 0),
        head(DAY1, none, "2. Search", SEARCH) + (1, 0, 0, 0, 0, 0, 0),
        head(DAY1, none, "1. Overall", CHECKOUT) + (1, 1, 0, 0, 0, 0, 0),
    }


def test_facts_by_event_day(spark):
    late = event(D1, "purchase", shard=D2, transaction="T")
    events, config = frame(spark, [event(D1), late, event(D2)]), ReportConfig(as_of=AS_OF)
    bought = lambda df: {r["date"]: r["has_purchase"] for r in df.collect()}
    assert bought(sessions.session_facts(events, config)) == {DAY1: False, DAY2: True}
    assert bought(sessions.session_facts(events, config, by_event_day=True)) == {DAY1: True, DAY2: False}
