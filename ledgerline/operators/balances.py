"""Balances reconstructed from the stored current balance and the journal.

The stored balance already includes every journal row, so a past balance is
the stored one minus the signed amounts (amount * direction) of the rows after
it. Running sums are computed in two levels so that no task has to hold all
rows of one user: rows are cut into hourly buckets, sums run within each
(user, hour) and bucket totals run per user, whose rows are bounded by the
number of active hours rather than the number of operations.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timecols import day_lit, day_of, epoch_micros, midnight, ntz
from ledgerline.operators.activity import user_daily_activity

BALANCE = "decimal(38,2)"


def _signed(ops: DataFrame) -> DataFrame:
    return ops.withColumn("signed_amount", (F.col("amount_oper") * F.col("direction")).cast("decimal(23,2)"))


def _numbered_history(ops: DataFrame, users: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Journal rows of known users with ``balance_after`` and ``number``, their place in the user's journal from 1."""
    rows = (_signed(ops.select("id_operation", "id_user", "dt", "amount_oper", "direction", *extra))
            .withColumn("bucket", F.floor(epoch_micros(F.col("dt")) / 3_600_000_000)))
    buckets = rows.groupBy("id_user", "bucket").agg(F.sum("signed_amount").alias("bucket_sum"),
                                                    F.count(F.lit(1)).alias("bucket_rows"))
    # Running sums always start at the end of a window's order, which takes linear time.
    of_user = Window.partitionBy("id_user")
    later = of_user.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = of_user.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets.select("id_user", "bucket", F.sum("bucket_sum").over(later).alias("from_bucket_on"),
                              F.coalesce(F.sum("bucket_rows").over(earlier), F.lit(0)).alias("rows_before"))
               .join(users.select("id_user", "user_balance"), "id_user"))
    so_far = (Window.partitionBy("id_user", "bucket").orderBy("dt", "id_operation")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (rows.withColumn("in_bucket", F.sum("signed_amount").over(so_far))
            .withColumn("number_there", F.count(F.lit(1)).over(so_far)))
    after = (F.col("user_balance") - F.col("from_bucket_on") + F.col("in_bucket")).cast(BALANCE)
    return rows.join(buckets, ["id_user", "bucket"]).select(
        "id_operation", "id_user", "dt", "signed_amount", *extra, after.alias("balance_after"),
        (F.col("rows_before") + F.col("number_there")).alias("number"))


def balance_history(ops: DataFrame, users: DataFrame) -> DataFrame:
    """The balance before and after every journal row of each known user, in (dt, id_operation) order."""
    return _numbered_history(ops, users).select(
        "id_operation", "id_user", "dt", "signed_amount",
        (F.col("balance_after") - F.col("signed_amount")).cast(BALANCE).alias("balance_before"), "balance_after")


def account_statements(users: DataFrame, ops: DataFrame, type_opers: DataFrame, from_day, to_day) -> DataFrame:
    """Each user's statement for a period: an opening line, the operations with the balance after each, a closing line.

    Lines are numbered from 0 per user. Users without operations have the two outer lines; a user without a stored
    balance has NULL balances.
    """
    start, end = midnight(from_day), midnight(to_day) + _dt.timedelta(days=1)
    since = ops.filter(F.col("dt") >= ntz(start))
    within = F.col("dt") < ntz(end)
    names = type_opers.select("id_type_oper", F.col("name_oper").alias("oper_name"))
    lines = (_numbered_history(since, users, ("id_type_oper",)).filter(within).join(names, "id_type_oper", "left")
             .select("id_user", F.col("number").alias("line_no"), F.lit("operation").alias("line_kind"), "dt",
                     "id_operation", "oper_name", "signed_amount", F.col("balance_after").alias("balance")))
    moved = (_signed(since.select("id_user", "dt", "amount_oper", "direction")).groupBy("id_user")
             .agg(F.sum("signed_amount").alias("since_start"), F.count(F.when(within, True)).alias("operations"),
                  F.sum(F.when(~within, F.col("signed_amount"))).alias("since_end")))

    def outer_line(kind: str, at: _dt.datetime, number, later: str):
        balance = (F.col("user_balance") - F.coalesce(F.col(later), F.lit(0))).cast(BALANCE)
        return F.struct(number.cast("long").alias("line_no"), F.lit(kind).alias("line_kind"), ntz(at).alias("dt"),
                        balance.alias("balance"))

    outer = (users.select("id_user", "user_balance").join(moved, "id_user", "left")
             .select("id_user", F.explode(F.array(
                 outer_line("opening", start, F.lit(0), "since_start"),
                 outer_line("closing", end, F.coalesce("operations", F.lit(0)) + 1, "since_end"))).alias("line"))
             .select("id_user", "line.*"))
    return outer.unionByName(lines, allowMissingColumns=True).select(*lines.columns)


def end_of_day_balances(ops: DataFrame, users: DataFrame) -> DataFrame:
    """Each known user's closing balance on every day with operations."""
    per_day = (_signed(ops.select("id_user", "dt", "amount_oper", "direction"))
               .groupBy("id_user", day_of(F.col("dt")).alias("dt_date"))
               .agg(F.count(F.lit(1)).alias("operations"), F.sum("signed_amount").alias("day_sum")))
    later = F.sum("day_sum").over(Window.partitionBy("id_user").orderBy(F.desc("dt_date"))
                                  .rowsBetween(Window.unboundedPreceding, -1))
    return (per_day.join(users.select("id_user", "user_balance"), "id_user")
            .select("id_user", "dt_date", "operations",
                    (F.col("user_balance") - F.coalesce(later, F.lit(0))).cast(BALANCE).alias("closing_balance")))


def balance_as_of(users: DataFrame, ops: DataFrame, at) -> DataFrame:
    """Every user's balance at ``at``: the stored balance minus the signed journal after it."""
    later = (_signed(ops.filter(F.col("dt") > ntz(at)).select("id_user", "amount_oper", "direction"))
             .groupBy("id_user").agg(F.sum("signed_amount").alias("later_sum"),
                                     F.count(F.lit(1)).alias("later_operations")))
    return (users.select("id_user", "user_balance").join(later, "id_user", "left")
            .select("id_user",
                    (F.col("user_balance") - F.coalesce(F.col("later_sum"), F.lit(0))).cast(BALANCE)
                    .alias("balance_at"),
                    F.coalesce(F.col("later_operations"), F.lit(0)).cast("bigint").alias("later_operations")))


def balance_reconciliation(users: DataFrame, ops: DataFrame) -> DataFrame:
    """The stored balance beside the signed journal sum and the opening balance it implies."""
    journal = (_signed(ops.select("id_user", "amount_oper", "direction"))
               .groupBy("id_user").agg(F.count(F.lit(1)).alias("journal_rows"),
                                       F.sum("signed_amount").alias("journal_net")))
    net = F.coalesce(F.col("journal_net"), F.lit(0)).cast(BALANCE)
    return (users.select("id_user", "user_balance").join(journal, "id_user", "left")
            .select("id_user", "user_balance",
                    F.coalesce(F.col("journal_rows"), F.lit(0)).cast("bigint").alias("journal_rows"),
                    net.alias("journal_net"),
                    (F.col("user_balance") - net).cast(BALANCE).alias("implied_opening")))


def trial_balance(users: DataFrame, ops: DataFrame, from_day, to_day) -> DataFrame:
    """Per day and currency: what all accounts held at its start and end, and what was credited and debited.

    Accounts are users with a stored balance, from which balances count back. Days without operations are listed
    too. The journal is reduced to users' days before it meets the accounts.
    """
    def total(column, name: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(BALANCE).alias(name)

    accounts = users.filter(F.col("user_balance").isNotNull()).select("id_user", "id_currency", "user_balance")
    moved = (user_daily_activity(ops.filter(F.col("dt") >= ntz(from_day))).join(accounts, "id_user")
             .select("id_currency", "dt_date", "credited", "debited", "net_flow", F.lit(0).cast(BALANCE).alias("held")))
    # Each currency's holdings stand on every day of the span, and its moves on their own days.
    zero = F.lit(0).cast(BALANCE)
    days = (accounts.groupBy("id_currency").agg(total("user_balance", "held"))
            .select("id_currency", F.explode(F.sequence(day_lit(from_day), day_lit(to_day))).alias("dt_date"),
                    zero.alias("credited"), zero.alias("debited"), zero.alias("net_flow"), "held"))
    per_day = (moved.unionByName(days).groupBy("dt_date", "id_currency")
               .agg(*[total(c, c) for c in ("credited", "debited", "net_flow", "held")]))
    later = Window.partitionBy("id_currency").orderBy(F.desc("dt_date")).rowsBetween(Window.unboundedPreceding, -1)
    closing = F.col("held") - F.coalesce(F.sum("net_flow").over(later), F.lit(0))
    return (per_day.withColumn("closing", closing.cast(BALANCE))
            .filter(F.col("dt_date").between(day_lit(from_day), day_lit(to_day)))
            .select("dt_date", "id_currency", (F.col("closing") - F.col("net_flow")).cast(BALANCE).alias("opening"),
                    "credited", "debited", "closing"))
