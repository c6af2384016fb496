"""Reversals and journal recovery over small ledger folders; all rows are made up."""

from __future__ import annotations

import json
from decimal import Decimal as D

import pytest

from ledgerline.operators import audit_log
from ledgerline.plans import closing_jobs, correction_jobs, reports
from ledgerline.sources import Ledger, published
from tests.fixtures import journal_frame, log_frame, store_ledger

DAY = ("2024-01-01 00:00:00", "2024-01-01 23:59:59")
AT = "2024-01-05 12:00:00"
# A negative top-up of user 1, and operations of users without a row or a balance.
EXTRA = [(20, "2024-01-01 20:00:00", 1, 1, "-3.00"), (21, "2024-01-01 21:00:00", 77, 1, "4.00"),
         (22, "2024-01-01 22:00:00", 4, 1, "5.00")]


def _payload(amount, kind=1, state="executed"):
    return json.dumps({"exec_state": state, "amount_oper": amount, "id_type_oper": kind})


LOGGED = [("2024-01-01 09:00:00", 1, 1, _payload("10.0")),  # in the journal
          ("2024-01-01 12:00:00", 1, 1, _payload(100)), ("2024-01-01 12:00:00", 1, 1, _payload("100.00")),  # once there, twice logged
          ("2024-01-04 10:00:00", 3, 2, _payload(8, 2)), ("2024-01-04 10:00:00", 3, 2, _payload(8, 2)),  # exact repeat, lost
          ("2024-01-04 11:00:00", 99, 1, _payload(6)),  # unknown user, lost
          ("2024-01-04 12:00:00", 1, 0, _payload(5, 42)), ("2024-01-04 12:00:00", 1, 1, _payload(None)),
          ("2024-01-04 13:00:00", 1, 1, _payload(5, None)),  # cannot be restored
          ("2024-01-04 14:00:00", 1, 1, _payload(5, 1, "Executed")), ("2024-01-04 15:00:00", 1, 1, "{"), ("2024-01-04 15:00:00", 1, 1, None)]


@pytest.fixture
def folder(spark, tmp_path):
    data, folder = str(tmp_path / "data"), str(tmp_path / "ledger")
    store_ledger(spark, data, user_operations=journal_frame(spark, EXTRA), log_users=log_frame(spark, LOGGED))
    closing_jobs.open_folder(spark, folder, data)
    return folder


def _reverse(spark, folder, span=DAY):
    return {r["id_user"]: tuple(r)[1:] for r in correction_jobs.reverse_operations(spark, folder, *span, 1, AT).collect()}


def test_reversal_cancels_each_operation_once(spark, folder):
    journal = set(Ledger(spark, folder).user_operations.collect())
    assert _reverse(spark, folder) == {1: (3, D("100.00"), D("-7.00")), 2: (1, D("10.00"), D("8.00")), 4: (1, None, None),
                                       77: (1, None, None)}
    t = Ledger(spark, folder)
    after = t.user_operations.collect()
    assert journal < set(after) and len({r["id_operation"] for r in after}) == len(after) == len(journal) + 6
    assert {r["id_user"]: r["user_balance"] for r in t.users.collect()} == {
        1: D("-7.00"), 2: D("8.00"), 3: D("0.00"), 4: None, 5: D("50.00"), 6: D("0.00")}
    sums = {(r["dt_date"].day, r["id_country"]): r["amount_aggregate"] for r in closing_jobs.daily_sums(spark, folder).collect()}
    assert sums == {(5, 1): D("-109.00"), (5, 2): D("-5.00")}
    total = reports.run_country_report(spark, folder, "2024-01-01 00:00:00", AT).where("country_name = 'Aland' AND oper_name = 'Deposit'")
    assert [r["amount_rub"] for r in total.collect()] == [0]
    # Neither a repeat nor a span that holds the counter-entries reverses anything more, only operations not yet cancelled.
    assert _reverse(spark, folder) == {}
    assert _reverse(spark, folder, ("2024-01-01 00:00:00", AT)) == {3: (1, D("0.00"), D("-200.00"))}


def test_every_counter_entry_is_logged_with_running_balances(spark, folder):
    _reverse(spark, folder)
    t = Ledger(spark, folder)
    logged = audit_log.parse_audit_params(t.log_users).where(f"dt = TIMESTAMP_NTZ '{AT}' AND idUser = 1").collect()
    assert {(r["amount_oper"], r["balance_before"], r["balance_after"]) for r in logged} == {
        (D("-10.00"), D("100.00"), D("90.00")), (D("-100.00"), D("90.00"), D("-10.00")), (D("3.00"), D("-10.00"), D("-7.00"))}
    assert t.log_users.where(f"dt = TIMESTAMP_NTZ '{AT}'").count() == 6


def test_restored_rows_are_those_the_journal_lacks(spark, folder):
    before = Ledger(spark, folder).user_operations.collect()
    restored = correction_jobs.restore_journal(spark, folder).collect()
    assert sorted((r["dt"].day, r["id_user"], r["id_type_oper"], r["direction"], r["amount_oper"]) for r in restored) == [
        (1, 1, 1, 1, D("100.00")), (4, 3, 2, -1, D("8.00")), (4, 99, 1, 1, D("6.00"))]
    after = Ledger(spark, folder).user_operations.collect()
    assert set(after) == {*before, *restored} and len({r["id_operation"] for r in after}) == len(after)
    aside = published.read_entry(spark, published.latest(spark, folder).tables["unrestorable_log"], log_frame(spark).schema)
    assert sorted(r["dt"].hour for r in aside.collect()) == [12, 12, 13]
    assert correction_jobs.restore_journal(spark, folder).count() == 0
    assert Ledger(spark, folder).user_operations.count() == len(after)


@pytest.mark.parametrize("correct", [_reverse, correction_jobs.restore_journal])
def test_a_stop_before_publishing_leaves_no_trace(spark, folder, monkeypatch, correct):
    def state():
        t = Ledger(spark, folder)
        return [sorted(map(str, rows.collect())) for rows in (t.user_operations, t.users, t.log_users)]

    def stop(*args):
        raise InterruptedError

    opened = state()
    with monkeypatch.context() as patched:
        patched.setattr(published, "publish", stop)
        with pytest.raises(InterruptedError):
            correct(spark, folder)
    assert state() == opened
    correct(spark, folder)
    journal = Ledger(spark, folder).user_operations.count()
    correct(spark, folder)
    assert journal > len(opened[0]) and Ledger(spark, folder).user_operations.count() == journal


def test_after_recovery_the_log_has_nothing_more_than_the_journal(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    closing_jobs.open_folder(spark, folder, sf0001)
    lost = audit_log.log_journal_reconciliation(Ledger(spark, folder).log_users, Ledger(spark, folder).user_operations)
    known = [r["id_type_oper"] for r in Ledger(spark, folder).type_opers.collect()]
    lacking = "log_rows > journal_rows AND amount_oper IS NOT NULL"
    expected = sum(r["log_rows"] - r["journal_rows"] for r in lost.where(lacking).collect() if r["id_type_oper"] in known)
    assert correction_jobs.restore_journal(spark, folder).count() == expected
    t = Ledger(spark, folder)
    left = audit_log.log_journal_reconciliation(t.log_users, t.user_operations).where(lacking).collect()
    assert all(r["id_type_oper"] not in known for r in left)
