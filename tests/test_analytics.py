"""Approximate, windowed and learned views checked against brute force or held-out data."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import activity, audit_log, intake, models, quality, sketches
from ledgerline.sources import Ledger


def test_velocity_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    seconds = {1: [0, 10, 20, 30, 40, 59, 60, 61, 200], 2: [0, 100, 200], 3: [5, 5, 5, 5, 5, 65], 4: [58, 59, 61, 62, 118]}
    rows, rid = [], 0
    for user, offsets in seconds.items():
        for s in offsets:
            rid += 1
            rows.append((rid, base + dt.timedelta(seconds=s), base, user, D("1.00"), 1))
    rows.append((rid + 1, base, base, None, D("1.00"), 1))
    requests = spark.createDataFrame(rows + rows[:2], schemas.REQUESTS)
    got = {r["id_user"]: (r["max_requests"], r["burst_start"]) for r in intake.velocity_alerts(requests).collect()}
    expected = {}
    for user, offsets in seconds.items():
        counts = [(sum(1 for t in offsets if s <= t <= s + 60), s) for s in offsets]
        best = max(c for c, _ in counts)
        if best >= 5:
            expected[user] = (best, base + dt.timedelta(seconds=min(s for c, s in counts if c == best)))
    assert got == expected


def test_quantiles_are_exact_for_small_groups(spark, sf0001):
    ops = Ledger(spark, sf0001).user_operations
    got = {r["id_type_oper"]: r for r in sketches.amount_quantiles(ops).collect()}
    values = {}
    for r in ops.select("id_type_oper", "amount_oper").collect():
        values.setdefault(r["id_type_oper"], []).append(r["amount_oper"])
    for kind, amounts in values.items():
        amounts.sort()
        n = len(amounts)
        assert got[kind]["rows"] == n
        for q, column in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            rank = math.ceil(q * n)
            if n <= 100:
                assert got[kind][column] == amounts[rank - 1]
            else:
                positions = [i + 1 for i, v in enumerate(amounts) if v == got[kind][column]]
                assert any(abs(p - rank) <= 0.01 * n for p in positions)


def test_approximate_active_users_close_to_exact(spark, sf0001):
    t = Ledger(spark, sf0001)
    exact = {(r["dt_date"], r["id_country"]): r["active_users"]
             for r in activity.daily_active_users(t.user_operations, t.users).collect()}
    approx = {(r["dt_date"], r["id_country"]): r["active_users_estimate"]
              for r in activity.approx_daily_active_users(t.user_operations, t.users).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 20:
            assert approx[key] == n
        assert abs(approx[key] - n) <= 0.05 * n


def test_heavy_hitters(spark, sf0001):
    ops = Ledger(spark, sf0001).user_operations
    counts = Counter(r["id_user"] for r in ops.select("id_user").collect())
    total = sum(counts.values())
    got = {r["id_user"]: r["rows_estimate"] for r in sketches.heavy_hitter_users(ops).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[u] >= 0.005 * total and abs(c - counts[u]) <= 0.001 * total for u, c in got.items())


def test_denial_model_ranks_later_requests(spark, sf001):
    t = Ledger(spark, sf001)
    later = models.denial_risk(t.requests, t.users, t.type_opers).filter("held_out").toPandas()
    ranks, denied = later["denial_probability"].rank(), later["denied"] == 1
    wins = ranks[denied].sum() - denied.sum() * (denied.sum() + 1) / 2
    assert wins / (denied.sum() * (~denied).sum()) > 0.75
    assert later["denial_probability"].between(0.001, 0.999).mean() > 0.5


def test_forecast_recovers_a_linear_trend(spark):
    countries = spark.createDataFrame([(1, "Aland")], schemas.COUNTRIES)
    currencies = spark.createDataFrame([(1, "RUB", D("1.00000"))], schemas.CURRENCIES)
    users = spark.createDataFrame([(1, D("0.00"), 1, 1)], schemas.USERS)
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 1, 1, 1, D(100 + 10 * i)) for i in range(10)]
    ops = spark.createDataFrame(rows, schemas.USER_OPERATIONS)
    got = sorted(models.turnover_forecast(ops, users, countries, currencies, horizon=3).collect(),
                 key=lambda r: r["dt_date"])
    assert [r["dt_date"] for r in got] == [dt.date(2024, 1, 11), dt.date(2024, 1, 12), dt.date(2024, 1, 13)]
    assert [round(r["forecast"], 6) for r in got] == [200.0, 210.0, 220.0]


def test_anomaly_scores_flag_an_outlier(spark):
    users = spark.createDataFrame([(1, D("0.00"), 1, 1)], schemas.USERS)
    amounts = ["10.00", "11.00", "9.00", "10.50", "9.50", "10.00", "5000.00"]
    rows = [(i, dt.datetime(2024, 1, 1, i), 1, 1, 1, D(a)) for i, a in enumerate(amounts)]
    ops = spark.createDataFrame(rows, schemas.USER_OPERATIONS)
    flagged = [r["amount_oper"] for r in models.amount_anomaly_scores(ops, users).filter("is_anomaly").collect()]
    assert flagged == [D("5000.00")]


def test_segments_cover_every_user(spark, sf0001):
    t = Ledger(spark, sf0001)
    segments = models.user_segments(t.user_operations, t.users, t.log_users, k=3)
    assert segments.count() == t.users.count()
    assert segments.select("segment").distinct().count() == 3


def test_country_names_that_differ_in_spelling_collide(spark):
    countries = spark.createDataFrame([(1, "Peru"), (2, " PERU"), (3, "Per\u00fa"), (4, "Chile"), (5, None), (6, None)],
                                      schemas.COUNTRIES)
    (row,) = quality.country_name_collisions(countries).collect()
    assert row["ids"] == [1, 2, 3] and set(row["names"]) == {"Peru", " PERU", "Per\u00fa"}


def test_denials_are_answered_within_exactly_one_span(spark):
    """Made-up log rows around the edges of the 24 hours and of the buckets that they are cut into."""
    def row(at, user, action, state, amount):
        return dt.datetime.fromisoformat(at), user, action, f'{{"exec_state":"{state}","amount_oper":{amount}}}'

    log = spark.createDataFrame([
        row("2024-01-01 10:00:00", 1, 2, "denied", 50), row("2024-01-02 10:00:00", 1, 1, "executed", 5),
        row("2024-01-01 10:00:00", 2, 2, "denied", 50), row("2024-01-02 10:00:01", 2, 1, "executed", 5),
        row("2024-01-01 10:00:00", 3, 2, "denied", 50), row("2024-01-01 10:00:00", 3, 2, "executed", 60),
        row("2024-01-01 10:00:00", 4, 2, "denied", 50), row("2024-01-01 23:59:59", 4, 2, "executed", 50),
        row("2024-01-01 10:00:00", 5, 2, "denied", 50), row("2024-01-02 01:00:00", 5, 2, "executed", 49),
        row("2024-01-01 10:00:00", 5, 2, "denied", 50)], schemas.LOG_USERS)
    (found,) = audit_log.denial_recovery(log).collect()
    assert (found["denials"], found["topped_up"], found["recovered"]) == (5, 1, 1)
