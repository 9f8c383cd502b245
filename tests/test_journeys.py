"""Funnels, orders and returning visitors against plain walks over small event sets."""

import datetime as dt
import random
from collections import defaultdict

from sessionlens.config import ReportConfig
from sessionlens.operators import journeys
from sessionlens.operators.orders import order_revenue_audit
from sessionlens.operators.visitors import visitor_retention
from tests.events import event, frame, item, param

CONFIG = ReportConfig(as_of=dt.date(2025, 12, 10))
D1, D2 = "20251201", "20251202"
DAY1, DAY2 = dt.date(2025, 12, 1), dt.date(2025, 12, 2)
HOUR = 3_600_000_000
MIDNIGHT = int(dt.datetime(2025, 12, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_site_funnel(spark):
    rows = [
        event(D1, "page_view", host="b", url="https://b/blog/x?y=/register/"),
        event(D1, "view_item", host="b", url="https://b/categories/t/"),
        event(D1, "view_item", host="b", url="https://b/Blog/", user="2.2"),
        event(D1, "page_view", host="b", url="https://b/journal/", user="3.3"),
        event(D1, "page_view", host="b", url="https://b/blog/", user=None),
        event(D1, "view_item", host="a", url="https://a/blog/", user="4.4"),
        event("20251130", "view_item", host="b", url="https://b/blog/"),
        event(D1, "view_item", host="b", url="https://b/blog/", shard=D2),
    ]
    found = journeys.site_funnel(frame(spark, rows), "b", D1, D2, {"Read": "/(blog|journal)/", "Shop": "/categories/"}, ["view_item", "purchase"])
    assert {tuple(r) for r in found.collect()} == {
        (DAY1, "Read", "view_item", 2, 1),
        (DAY1, "Read", "purchase", 2, 0),
        (DAY1, "Shop", "view_item", 1, 1),
        (DAY1, "Shop", "purchase", 1, 0),
        (DAY2, "Read", "view_item", 1, 1),
        (DAY2, "Read", "purchase", 1, 0),
    }


def test_ordered_funnel_equals_a_walk_in_time(spark):
    rng, steps = random.Random(8), list(journeys.PURCHASE_STEPS.values())
    sessions, rows = defaultdict(list), []
    for _ in range(1500):
        sid, name = rng.randrange(150), rng.choice([*steps, "page_view"])
        at, market = MIDNIGHT + rng.randint(-4, 4) * HOUR, rng.choice([None, None, "m1", "m2"])
        for _ in range(rng.choice([1, 1, 2])):  # repeated rows change nothing
            rows.append(event(D1, name, sid=sid, ts=at, params=[param("market_id", s=market)] if market else []))
        sessions[sid].append((at, name, market))
    expected = defaultdict(lambda: [0, 0, 0, 0, []])
    for events in sessions.values():
        now, times = 0, []
        for step in steps:
            later = [at for at, name, _ in events if name == step and at >= now]
            if not later:
                break
            now = min(later)
            times.append(now)
        if times:
            day = DAY1 if times[0] < MIDNIGHT else DAY2
            group = expected[day, max((m for _, _, m in events if m), default="(not set)")]
            for i in range(len(times)):
                group[i] += 1
            if len(times) == 4:
                group[4].append((times[3] - times[0]) / 1e6)
    found = journeys.ordered_purchase_funnel(frame(spark, [*rows, event(D1, "view_item", sid=1, user=None)]).repartition(5), CONFIG).collect()
    assert {(r[0], r[1]) for r in found} == set(expected)
    for day, market, *counts, mean in found:
        *own, waits = expected[day, market]
        assert counts == own
        assert mean is None if not waits else abs(mean - sum(waits) / len(waits)) < 1e-6


def test_products_count_only_where_they_are_carried(spark):
    a, b = item(sku=1, category="c", lob="l"), item(sku=2)
    rows = [
        event(D1, "view_item", items=[a, a]),
        event(D1, "view_item", items=[a]),
        event(D1, "purchase", items=[b]),
        event(D1, "purchase", items=[b], sid=7),
        event(D1, "view_item_list", items=[b], user=None),
        event(D1, "page_view", items=[a], user="9.9"),
        event(D1, "add_to_cart", items=[]),
    ]
    none = "(not set)"
    assert {tuple(r) for r in journeys.product_funnel(frame(spark, rows), CONFIG).collect()} == {
        (DAY1, "1", none, "l", "c", none, 0, 1, 0, 0, 0, 0),
        (DAY1, "2", none, none, none, none, 0, 0, 0, 0, 2, 1),
    }


def test_order_revenue_counts_once(spark):
    buy = lambda order, at=MIDNIGHT, **value: event(D1, "purchase", ts=at, transaction=order, params=[param("value", **value)])
    rows = [
        buy("A", d=10.0),
        buy("A", d=10.0),
        buy("A", at=MIDNIGHT - 1, i=12),
        buy("B", s="7.50"),
        buy("C", s="7,50"),
        event(D1, "purchase", ts=MIDNIGHT, transaction="D", sid=None, params=[param("value", d=3.0)]),
        event(D1, "purchase", ts=MIDNIGHT, transaction="E", params=[param("value"), param("value", d=9.0)]),
        buy("(not set)", d=1.0),
        buy(None, d=1.0),
        event(D1, "page_view", transaction="F"),
    ]
    assert {tuple(r) for r in order_revenue_audit(frame(spark, rows), CONFIG).collect()} == {
        ("A", DAY1, 3, 12.0, 20.0),
        ("B", DAY2, 1, 7.5, 0.0),
        ("C", DAY2, 1, None, 0.0),
        ("D", DAY2, 1, 3.0, 0.0),
        ("E", DAY2, 1, None, 0.0),
    }


def test_visitors_come_back(spark):
    week, touched = 7 * 24 * HOUR, lambda row, at: (*row[:7], at, *row[8:])
    rows = [  # the second of December 2025 is a Tuesday
        event(D1, ts=MIDNIGHT),
        event(D1, "purchase", ts=MIDNIGHT + week),
        event(D1, ts=MIDNIGHT + week),
        event(D1, user="2.2", ts=MIDNIGHT - 24 * HOUR),
        touched(event(D1, user="3.3", ts=MIDNIGHT), MIDNIGHT - 2 * 24 * HOUR),
        event(D1, user=None, ts=MIDNIGHT),
    ]
    assert {tuple(r) for r in visitor_retention(frame(spark, rows), CONFIG).collect()} == {
        (DAY1, 0, 2, 2, 0),
        (DAY1, 1, 2, 1, 1),
        (dt.date(2025, 11, 24), 1, 1, 1, 0),
    }
