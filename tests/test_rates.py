"""The stored history of rates and the worth of balances; all rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal as D, localcontext

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators.revaluation import rates_in_force, worth
from ledgerline.plans import closing_jobs, rate_jobs
from ledgerline.sources import Ledger, published
from tests.fixtures import store_ledger


def test_a_new_rate_leaves_past_days_unchanged(spark, tmp_path):
    data, folder = str(tmp_path / "data"), str(tmp_path / "ledger")
    store_ledger(spark, data)
    closing_jobs.open_folder(spark, folder, data)
    rate_jobs.store_current_rates(spark, folder, "2023-12-31")
    before = sorted(map(str, rate_jobs.fx_revaluation(spark, folder, "2024-01-01", "2024-01-02").collect()))

    changed = f"{folder}/currencies/changed"
    Ledger(spark, folder).currencies.withColumn("base_rate", (F.col("base_rate") * 2).cast(schemas.RATE)).write.parquet(changed)
    published.publish(spark, folder, published.latest(spark, folder), {"currencies": {"paths": [changed]}})
    for day in ("2023-12-31", "2024-01-03"):
        rate_jobs.store_current_rates(spark, folder, day)
    rows = rate_jobs.fx_revaluation(spark, folder, "2024-01-01", "2024-01-03").collect()
    assert sorted(str(r) for r in rows if r["dt_date"].day < 3) == before
    third = {r["id_currency"]: r for r in rows if r["dt_date"].day == 3}
    # Users 2's 10.00 at 0.0125 are worth 800, and half of that once the rate has doubled.
    assert (third[2]["opening_base"], third[2]["revaluation"], third[2]["movement"]) == (D(800), D(-400), D(0))
    assert third[3]["opening_base"] is None and third[3]["closing_base"] is None


def test_days_without_a_rate_keep_the_last_one(spark):
    rows = [(dt.date(2024, 1, 1), 1, D("2")), (dt.date(2024, 1, 4), 1, None), (dt.date(2024, 1, 6), 1, D("3")), (dt.date(2024, 1, 5), 2, D("7"))]
    found = rates_in_force(spark.createDataFrame(rows, schemas.DAILY_RATES), "2024-01-03", "2024-01-06").where("dt_date >= '2024-01-03'")
    assert {(r["id_currency"], r["dt_date"].day): (r["base_rate"], r["previous_rate"]) for r in found.collect()} == {
        (1, 3): (2, 2), (1, 4): (None, 2), (1, 5): (None, None), (1, 6): (3, None), (2, 5): (7, None), (2, 6): (7, 7)}


def test_worth_is_rounded_once(spark):
    amounts = [D("0.01"), D("-0.01"), D("123456789012345678.91"), D("-99999999999999999999.99"), D("0.05")]
    rates = [D("0.00001"), D("3.00000"), D("9999999999.99999"), D("20000.00001"), D("20000.00000"), D("1.00007")]
    pairs = [(a, r) for a in amounts for r in rates]
    found = spark.createDataFrame(pairs, "a decimal(38,2), r decimal(15,5)").select("a", "r", worth(F.col("a"), F.col("r")).alias("w"))
    with localcontext() as context:
        context.prec = 80
        for row in found.collect():
            assert row["w"] == (row["a"] / row["r"]).quantize(D("0.000001"), ROUND_HALF_UP), row
