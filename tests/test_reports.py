"""Reports and daily sums on a hand-worked journal."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D

import pytest

from ledgerline import schemas
from ledgerline.operators import aggregates as agg
from ledgerline.operators.valuation import value_operations
from ledgerline.plans import aggregation_jobs, reports
from tests.fixtures import dimensions, journal_frame

RANGE = ("2024-01-01 12:00:00", "2024-01-03 12:00:00")


def _table(rows):
    return {tuple(r[:-3]): tuple(None if v is None else D(v).normalize() for v in r[-3:]) for r in rows}


def _expect(rows):
    return {tuple(r[:-3]): tuple(None if v is None else D(v).normalize() for v in r[-3:]) for r in rows}


COUNTRY = [("Aland", "Deposit", "262.60", "2.60", "260.00"), ("Aland", "Withdrawal", "123.00", "3.00", "120.00"),
           ("Aland", "TOTAL", "385.60", "5.60", "380.00"), ("Borea", "Deposit", "202.00", "2.00", "200.00"),
           ("Borea", "Withdrawal", None, None, "30.00"), ("Borea", "TOTAL", "202.00", "2.00", "230.00"),
           ("TOTAL", "TOTAL", "587.60", "7.60", "610.00")]


def _reports_inputs(spark, extra=()):
    countries, currencies, types, users = dimensions(spark)
    return journal_frame(spark, extra), users, countries, currencies, types


def test_country_report(spark):
    ops, users, countries, currencies, types = _reports_inputs(spark)
    got = reports.country_report(ops, users, countries, currencies, types, *RANGE).collect()
    assert _table(got) == _expect(COUNTRY)


def test_merged_tiers_equal_country_report(spark):
    ops, users, countries, currencies, types = _reports_inputs(spark)
    by_currency = agg.daily_aggregates_span(ops, users, "2024-01-02", "2024-01-02", by_currency=True)
    got = reports.tiered_report_merged(ops, by_currency, users, countries, currencies, types, *RANGE).collect()
    assert _table(got) == _expect(COUNTRY)


def test_three_tiers(spark):
    ops, users, countries, currencies, types = _reports_inputs(spark)
    stored = agg.daily_aggregates(ops, users, "2024-01-02")
    got = reports.tiered_report(ops, stored, users, countries, currencies, types, *RANGE).collect()
    expected = [("head", "Aland", "Deposit", "101.02525", "1.00025", "100.025"),
                ("head", "Aland", "TOTAL", "101.02525", "1.00025", "100.025"),
                ("head", "TOTAL", "TOTAL", "101.02525", "1.00025", "100.025"),
                ("middle", "Aland", "Withdrawal", "42.025", "1.025", "41.00"),
                ("middle", "Aland", "TOTAL", "42.025", "1.025", "41.00"),
                ("middle", "TOTAL", "TOTAL", "42.025", "1.025", "41.00"),
                ("tail", "Borea", "Deposit", "202.00", "2.00", "200.00"),
                ("tail", "Borea", "Withdrawal", None, None, "30.00"),
                ("tail", "Borea", "TOTAL", "202.00", "2.00", "230.00"),
                ("tail", "TOTAL", "TOTAL", "202.00", "2.00", "230.00")]
    assert _table(got) == _expect(expected)


def _total_net(rows, tier=None):
    return [r["amount_no_comiss_rub"] for r in rows
            if r["country_name"] == "TOTAL" and (tier is None or r["tier"] == tier)]


def test_edge_ranges(spark):
    ops, users, countries, currencies, types = _reports_inputs(spark)
    by_currency = agg.daily_aggregates_span(ops, users, "2024-01-01", "2024-01-03", by_currency=True)
    stored = agg.daily_aggregates_span(ops, users, "2024-01-01", "2024-01-03")
    same_day = ("2024-01-03 00:00:00", "2024-01-03 12:00:00")
    assert _total_net(reports.country_report(ops, users, countries, currencies, types, *same_day).collect()) == [D("230.00")]
    assert _total_net(reports.tiered_report_merged(ops, by_currency, users, countries, currencies, types,
                                                   *same_day).collect()) == [D("230.00")]
    assert _total_net(reports.tiered_report(ops, stored, users, countries, currencies, types,
                                            *same_day).collect()) == [D("200.00")]
    reverse = (RANGE[1], RANGE[0])
    assert reports.country_report(ops, users, countries, currencies, types, *reverse).count() == 0
    assert reports.tiered_report_merged(ops, by_currency, users, countries, currencies, types, *reverse).count() == 0
    tail = reports.tiered_report(ops, stored, users, countries, currencies, types, *reverse).collect()
    assert _total_net(tail, "tail") == [D("110.00")]
    empty = ("2030-01-01 00:00:00", "2030-01-02 00:00:00")
    assert reports.country_report(ops, users, countries, currencies, types, *empty).count() == 0
    assert reports.country_report(ops, users, countries, currencies, types, None, RANGE[1]).count() == 0


def test_unconvertible_and_unknown_users(spark):
    extra = [(9, "2024-01-02 08:00:00", 5, 1, "7.00"), (10, "2024-01-02 09:00:00", 6, 1, "100.00"),
             (11, "2024-01-02 09:30:00", 9, 1, "1.00")]
    ops, users, countries, currencies, types = _reports_inputs(spark, extra)
    valued = {r["id_operation"]: r for r in value_operations(ops, users, currencies, types).collect()}
    assert valued[10]["net"] == D("33.333333") and valued[9]["net"] is None and 11 not in valued
    got = reports.country_report(ops, users, countries, currencies, types, *RANGE).collect()
    nulls = [r for r in got if r["country_name"] is None]
    assert len(nulls) == 2 and all(r["amount_no_comiss_rub"] is None for r in nulls)
    total = [r for r in got if r["country_name"] == "TOTAL"][0]
    assert total["amount_no_comiss_rub"] == D("610.00") + D("33.333333")


def test_user_report(spark):
    ops, users, countries, currencies, types = _reports_inputs(spark)
    got = reports.user_report(ops, users, currencies, types, *RANGE, id_user=2).collect()
    assert {r["name_oper"]: (r["amount_rub"], r["amount_comiss_rub"], r["amount_no_comiss_rub"]) for r in got} == {
        "Top-up": (D("161.60"), D("1.60"), D("160.00")), "Payout": (D("82.00"), D("2.00"), D("80.00"))}


def test_daily_sum_mixes_currencies_and_upsert_replaces(spark):
    ops, users, *_ = _reports_inputs(spark)
    fresh = agg.daily_aggregates(ops, users, "2024-01-02")
    assert [tuple(r) for r in fresh.collect()] == [(1, dt.date(2024, 1, 2), 2, D("41.00"))]
    stale = spark.createDataFrame([(1, dt.date(2024, 1, 2), 2, D("5.00")), (1, dt.date(2024, 1, 2), 2, D("6.00")),
                                   (2, dt.date(2024, 1, 1), 1, D("1.00"))], schemas.AGGREGATES)
    once = agg.upsert_aggregates(stale, fresh)
    twice = agg.upsert_aggregates(once, fresh)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [(1, dt.date(2024, 1, 2), 2, D("41.00")),
                                                         (2, dt.date(2024, 1, 1), 1, D("1.00"))]


def test_consolidation_replaces_only_its_day_and_repeats_cleanly(spark, tmp_path):
    ops, users, *_ = _reports_inputs(spark)
    table = str(tmp_path / "aggregates")
    stored = spark.createDataFrame([(1, dt.date(2024, 1, 2), 2, D("5.00")), (1, dt.date(2024, 1, 2), 2, D("6.00")),
                                    (7, dt.date(2024, 1, 5), 1, D("9.00")), (1, dt.date(2024, 1, 1), 1, D("3.00"))],
                                   schemas.AGGREGATES)
    aggregation_jobs.create_aggregates_table(stored, table)
    untouched = sorted((tmp_path / "aggregates" / "dt_date=2024-01-01").iterdir())
    aggregation_jobs.consolidate_day(ops, users, table, "2024-01-03")
    first = sorted(aggregation_jobs.read_aggregates_table(spark, table).collect())
    aggregation_jobs.consolidate_day(ops, users, table, "2024-01-03")
    assert sorted(aggregation_jobs.read_aggregates_table(spark, table).collect()) == first
    assert sorted((tmp_path / "aggregates" / "dt_date=2024-01-01").iterdir()) == untouched
    assert sorted(tuple(r) for r in first) == [(1, dt.date(2024, 1, 1), 1, D("3.00")),
                                               (1, dt.date(2024, 1, 2), 2, D("41.00")),
                                               (7, dt.date(2024, 1, 5), 1, D("9.00"))]
    aggregation_jobs.consolidate_day(ops, users, table, "2024-01-06")
    days = {r["dt_date"] for r in aggregation_jobs.read_aggregates_table(spark, table).collect()}
    assert dt.date(2024, 1, 5) not in days


def test_division_is_exact_for_large_rates(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions.money import net_divide

    r = random.Random(8)
    pairs = []
    for _ in range(3000):
        # Amounts next to an exact half of a millionth, where one hundredth more or less decides.
        rate = r.randrange(10**9, 10**15)
        half = (2 * r.randrange(0, 10**r.randint(1, 9)) + 1) * rate // (2 * 10**9)
        pairs += [(D(r.choice([1, -1]) * (half + step)).scaleb(-2), D(rate).scaleb(-5)) for step in (0, 1)]
    pairs += [(D("5.00"), D(0)), (D("5.00"), None), (None, D(3)), (D("99999999999999999.99"), D("0.00001"))]
    rows = spark.createDataFrame(pairs, "a decimal(19,2), r decimal(15,5)")
    for amount, rate, net in rows.select("a", "r", net_divide(F.col("a"), F.col("r"))).collect():
        if amount is None or not rate:
            assert net is None
            continue
        a, b = abs(int(amount * 100)), int(rate * 100000)
        expected = (2 * a * 10**9 + b) // (2 * b)
        assert net == D(expected if amount > 0 else -expected).scaleb(-6), (amount, rate)


def test_collated_report_has_no_python_stage(spark, sf0001):
    plan = reports.run_country_report_collated(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_spellings_of_one_name(spark):
    from ledgerline.operators.quality import canonical_country_names

    names = ["Côte d'Or", " cote D'OR", "CO\u0302TE d'or ", "Cote-d'Or", None, "", " ", "Țara", "tara"]
    rows = spark.createDataFrame(list(enumerate(names)), schemas.COUNTRIES)
    found = dict(canonical_country_names(rows).collect())
    assert len({found[i] for i in (0, 1, 2)}) == 1 and found[3] == "Cote-d'Or" and found[4] is None
    assert found[5] == found[6] == "" and found[7] == found[8] == "tara"


def test_collated_report_merges_spelling_variants(spark):
    countries = spark.createDataFrame([(1, "Aland"), (2, " åland "), (3, None)], schemas.COUNTRIES)
    _, currencies, types, users = dimensions(spark)
    ops = journal_frame(spark)
    got = reports.country_report_collated(ops, users, countries, currencies, types, *RANGE).collect()
    plain = reports.country_report(ops, users, countries, currencies, types, *RANGE).collect()
    names = {r["country_name"] for r in got}
    assert names == {"Aland", "TOTAL"}
    assert {r["country_name"] for r in plain} == {"Aland", " åland ", "TOTAL"}
    total = [r for r in got if r["country_name"] == "TOTAL"]
    assert total == [r for r in plain if r["country_name"] == "TOTAL"]


def test_merged_report_equals_country_report_for_any_range(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    ops, users, countries, currencies, types = _reports_inputs(spark)
    # Rates 1 and 0.0125 divide amounts exactly, so the two reports must agree to the last digit.
    users = users.filter("id_user in (1, 2, 3)")
    by_currency = agg.daily_aggregates_span(ops, users, "2023-12-30", "2024-01-05", by_currency=True)
    moments = st.integers(0, 4 * 24 * 6).map(lambda k: dt.datetime(2023, 12, 31, 20) + dt.timedelta(minutes=10 * k))

    @settings(max_examples=6, deadline=None)
    @given(moments, moments)
    def check(a, b):
        start, end = sorted([a, b])
        merged = reports.tiered_report_merged(ops, by_currency, users, countries, currencies, types, start, end)
        plain = reports.country_report(ops, users, countries, currencies, types, start, end)
        assert Counter(merged.collect()) == Counter(plain.collect())

    check()


def test_merged_report_reads_a_stored_per_currency_table(spark, tmp_path):
    ops, users, countries, currencies, types = _reports_inputs(spark)
    table = str(tmp_path / "by_currency")
    seed = agg.daily_aggregates_span(ops, users, "2024-01-01", "2024-01-01", by_currency=True)
    aggregation_jobs.create_aggregates_table(seed, table)
    aggregation_jobs.backfill_aggregates(ops, users, table, "2024-01-01", "2024-01-03", by_currency=True)
    aggregation_jobs.consolidate_day(ops, users, table, "2024-01-03", by_currency=True)
    stored = aggregation_jobs.read_aggregates_table(spark, table, by_currency=True)
    assert sorted(stored.collect()) == sorted(
        agg.daily_aggregates_span(ops, users, "2024-01-01", "2024-01-03", by_currency=True).collect())
    got = reports.tiered_report_merged(ops, stored, users, countries, currencies, types, *RANGE).collect()
    assert _table(got) == _expect(COUNTRY)
