"""Related products, searches and the chance to buy, against plain computations over small event sets."""

import datetime as dt
import random
from collections import defaultdict
from itertools import permutations

import pytest

from sessionlens.config import ReportConfig
from sessionlens.operators.propensity import purchase_propensity
from sessionlens.operators.recommendations import related_products
from sessionlens.operators.searches import site_search_report
from tests.events import event, frame, item

AS_OF = dt.date(2025, 12, 31)
CONFIG = ReportConfig(as_of=AS_OF)
D1 = "20251201"
HOUR = 3_600_000_000
NOON = int(dt.datetime(2025, 12, 1, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


@pytest.mark.parametrize("part_size", [2, 500])
def test_related_products_equal_all_pairs_of_each_session(spark, part_size):
    rng, baskets, rows = random.Random(3), defaultdict(set), []
    for _ in range(400):
        sid, skus = rng.randrange(60) ** 2 // 60, [rng.randrange(12) for _ in range(rng.randrange(3))]
        rows.append(event(D1, rng.choice(["view_item", "add_to_cart", "purchase"]), sid=sid, items=[item(sku=s) for s in skus]))
        baskets[sid].update(map(str, skus))
    rows += rows[:50]  # repeated rows change nothing
    rows += [
        event(D1, "page_view", items=[item(sku=1), item(sku=99)]),
        event(D1, "view_item", user=None, items=[item(sku=1), item(sku=99)]),
        event(D1, "view_item", sid=None, items=[item(sku=1), item(sku=99)]),
        event(D1, "view_item", sid=0, items=[item(sku_str="98"), item()]),
        event(D1, "view_item", sid=0, items=None),
    ]
    touching, shared = defaultdict(int), defaultdict(int)
    for basket in baskets.values():
        for sku in basket:
            touching[sku] += 1
        for pair in permutations(basket, 2):
            shared[pair] += 1
    sessions = sum(map(bool, baskets.values()))
    found = related_products(frame(spark, rows), CONFIG, part_size).collect()
    assert {tuple(r[:5]) for r in found} == {(a, b, n, touching[a], touching[b]) for (a, b), n in shared.items()}
    assert len(found) == len(shared)
    assert all(r.lift == pytest.approx(r[2] * sessions / (r[3] * r[4])) for r in found)


def _search(query, at=NOON, **more):
    return event(D1, "view_search_results", url=f"https://h/search/{query}", ts=at, **more)


@pytest.mark.parametrize(
    "query, term",
    [
        ("?q=Two++Man%20TENT", "two man tent"),
        ("?a=1&q=%C3%89lan%2B&q=no", "élan+"),
        ("?q=a%E2%80%83%C2%A0b%0A#q=no", "a b"),
        ("?q=100%+wool%21", "100% wool%21"),
        ("?q=%FFa%21", "%ffa%21"),
        ("?q=%EF%BF%BDa%21", "�a!"),
        ("?Q=a", None),
        ("?xq=a", None),
        ("?q=+%20", None),
        ("", None),
    ],
)
def test_search_terms(spark, query, term):
    found = site_search_report(frame(spark, [_search(query)]), CONFIG).collect()
    assert [r.term for r in found] == ([term] if term else [])


def test_what_follows_a_search(spark):
    rows = [
        _search("?q=tent"),
        _search("?q=TENT", NOON + 24 * HOUR),  # again: the first day counts
        _search("?q=stove", NOON + 13 * HOUR),  # past midnight
        event(D1, "view_item", ts=NOON),
        event(D1, "add_to_cart", ts=NOON - 1),
        event(D1, "purchase", ts=NOON + 14 * HOUR),
        _search("?q=tent", sid=2),
        _search("?q=tent", sid=2),
        _search("?q=tent", user=None),
        event(D1, url="https://h/find/?q=tent", sid=3, ts=NOON),
        event(D1, "view_item", sid=4, ts=NOON),
    ]
    assert {tuple(r) for r in site_search_report(frame(spark, rows), CONFIG).collect()} == {
        (dt.date(2025, 12, 1), "tent", 2, 1, 0, 1),
        (dt.date(2025, 12, 2), "stove", 1, 0, 0, 1),
    }


def _visits(rng, buys):
    """Visitors before and after the third of December 2025, some with carts; ``buys(carted)`` says who returns to buy."""
    rows = []
    for i in range(400):
        user, carted = f"{i}.1", rng.random() < 0.2
        for sid in range(rng.randint(1, 4)):
            rows.append(event(f"202511{rng.randint(1, 30):02}", user=user, sid=sid))
        if carted:
            rows.append(event("20251115", "add_to_cart", user=user, sid=0))
        if rng.random() < 0.3:
            rows.append(event("20251210", user=user, sid=8))
        if buys(carted):
            rows.append(event("20251212", "purchase", user=user, sid=9))
    return rows


def test_who_carted_before_outscores_others(spark):
    rows = _visits(random.Random(5), lambda carted: carted)
    found = purchase_propensity(frame(spark, [*rows, event(D1, user=None)]), AS_OF).collect()
    assert len(found) == len({r.user_pseudo_id for r in found}) == 400
    with_cart, without = ([r.buy_score for r in found if bool(r.cart_sessions) is c] for c in (True, False))
    assert min(with_cart) > max(without)
    assert sum(with_cart + without) / 400 == pytest.approx(len(with_cart) / 400, rel=0.1)
    buyers = [r for r in found if r.purchase_sessions]
    assert len(buyers) == len(with_cart) and all(r.sessions >= 2 for r in buyers)


def test_mean_score_is_the_share_of_buyers(spark):
    rng = random.Random(6)
    found = purchase_propensity(frame(spark, _visits(rng, lambda carted: rng.random() < (0.5 if carted else 0.05))), AS_OF).collect()
    share = sum(r.purchase_sessions for r in found) / 400
    assert sum(r.buy_score for r in found) / 400 == pytest.approx(share, rel=0.05)


def test_scores_without_anything_to_learn(spark):
    scores = lambda rows: [r.buy_score for r in purchase_propensity(frame(spark, rows), AS_OF).collect()]
    assert scores([]) == []
    assert scores(_visits(random.Random(7), lambda carted: False)) == [0.0] * 400
    assert scores([event("20251201"), event("20251210", "purchase")]) == [1.0]
    assert scores([event("20251210", "purchase")]) == [0.0]  # nobody was known before
