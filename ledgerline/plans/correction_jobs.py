"""Corrections of a ledger folder: cancel operations that were posted wrongly, and recover journal rows from the audit log.

Like the nightly run, a correction writes new files and then publishes one record, so all its effects appear together. One
that stops earlier has changed nothing. Journal rows are never altered or removed. New rows take ids below all ids in the
journal, zero included, because later requests bring their own positive ids.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions.audit_json import executed_payload
from ledgerline.functions.timecols import as_date, ntz
from ledgerline.operators.audit_log import LOG_COLUMNS, parse_audit_params
from ledgerline.operators.balances import balance_history
from ledgerline.plans.closing_jobs import days_of, open_folder, restate_days
from ledgerline.session import fresh_path
from ledgerline.sources import Ledger, published

# Counter-entries with the operation that each cancels.
REVERSALS = T.StructType([*schemas.USER_OPERATIONS.fields, T.StructField("reversed_id", T.LongType()),
                          T.StructField("reversed_dt", T.TimestampNTZType())])
REVERSED_USERS = T.StructType([T.StructField("id_user", T.LongType()), T.StructField("operations", T.LongType()),
                               T.StructField("balance_before", schemas.MONEY), T.StructField("balance_after", schemas.SUM_MONEY)])
_OPERATION = ["id_user", "dt", "id_type_oper", "amount_oper"]


def _with_new_ids(rows: DataFrame, journal: DataFrame) -> DataFrame:
    lowest = journal.agg(F.least(F.min("id_operation"), F.lit(0))).first()[0]
    return rows.withColumn("id_operation", F.lit(lowest - 1) - F.monotonically_increasing_id())


def _stored(rows: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    rows.select(*schema.fieldNames()).write.parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def _counter_log(entries: DataFrame, closing: DataFrame) -> DataFrame:
    """An audit row per counter-entry; its balances follow the order in which the cancelled operations were made."""
    in_order = entries.withColumn("dt", F.col("reversed_dt"))
    running = balance_history(in_order, closing).select("id_operation", "balance_before", "balance_after")
    action = F.when(F.col("direction") == 1, 1).when(F.col("direction") == -1, 2).otherwise(0)
    payload = executed_payload(F.col("amount_oper"), F.col("id_type_oper"), F.col("balance_after"), F.col("balance_before"))
    return entries.join(running, "id_operation", "left").select(
        "dt", F.col("id_user").alias("idUser"), action.cast("long").alias("idAction"), payload.alias("Params"))


def reverse_operations(spark: SparkSession, folder: str, p_from, p_to, id_type_oper: int, at) -> DataFrame:
    """Cancel every operation of one type made from ``p_from`` to ``p_to`` by a counter-entry dated ``at``.

    Balances are corrected even below zero, each counter-entry is logged, and the daily sums of ``at`` are restated. Operations
    that an earlier run has cancelled are left out, and so are counter-entries themselves. Returns one row per user with
    the number of cancelled operations and the balance before and after, NULL where none is stored.
    """
    before = published.latest(spark, folder)
    t = Ledger(spark, folder)
    run = f"reversal-{uuid.uuid4().hex}"
    batch = t.user_operations.where((F.col("dt") >= ntz(p_from)) & (F.col("dt") <= ntz(p_to)) & (F.col("id_type_oper") == id_type_oper))
    if "reversals" in before.tables:
        earlier = published.read_entry(spark, before.tables["reversals"], REVERSALS)
        batch = batch.join(earlier.select(F.explode(F.array("id_operation", "reversed_id")).alias("id_operation")),
                           "id_operation", "left_anti")
    counter = batch.select("id_user", "id_type_oper", "direction", (-F.col("amount_oper")).alias("amount_oper"), ntz(at).alias("dt"),
                           F.col("id_operation").alias("reversed_id"), F.col("dt").alias("reversed_dt"))
    entries = _stored(_with_new_ids(counter, t.user_operations), f"{folder}/reversals/{run}", REVERSALS)

    change = F.coalesce(F.sum(F.col("amount_oper") * F.col("direction")), F.lit(0))
    per_user = entries.groupBy("id_user").agg(F.count(F.lit(1)).alias("operations"), change.alias("change"))
    corrected = per_user.join(t.users.select("id_user", F.col("user_balance").alias("balance_before")), "id_user", "left").withColumn(
        "balance_after", (F.col("balance_before") + F.col("change")).cast(schemas.SUM_MONEY))
    corrected = _stored(corrected, f"{folder}/reversed_users/{run}", REVERSED_USERS)
    if corrected.isEmpty():
        return corrected

    closing = corrected.select("id_user", F.col("balance_after").alias("user_balance"))
    users = t.users.join(corrected.select("id_user", "balance_after"), "id_user", "left").withColumn(
        "user_balance", F.coalesce("balance_after", "user_balance").cast(schemas.MONEY))
    effects = {"user_operations": entries, "users": users, "log_users": _counter_log(entries, closing)}
    paths = {name: f"{folder}/{name}/{run}" for name in effects}
    with ThreadPoolExecutor(max_workers=len(effects)) as pool:
        written = dict(zip(effects, pool.map(lambda name: _stored(effects[name], paths[name], schemas.TABLES[name]), effects)))
    sums = restate_days(before, t.user_operations.unionByName(written["user_operations"]), written["users"],
                        {as_date(at)}, f"{folder}/daily_sums/{run}")
    reversals = published.with_rows(before.tables.get("reversals", {"paths": []}), f"{folder}/reversals/{run}")
    tables = {name: published.with_rows(before.tables[name], paths[name]) for name in ("user_operations", "log_users")}
    published.publish(spark, folder, before,
                      tables | {"users": {"paths": [paths["users"]]}, "daily_sums": sums, "reversals": reversals})
    return corrected


def restore_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Append every executed operation that the audit log records and the journal lacks; return the appended rows.

    Operations match by user, second, type and amount, and each is restored as often as the log has more of it. Exact repeats
    of a log row count once. Log rows without an amount or a known type are set aside in the folder's table
    ``unrestorable_log``. The daily sums of all days with restored rows are restated; balances include these operations already.
    """
    before = published.latest(spark, folder)
    t = Ledger(spark, folder)
    run = f"restored-{uuid.uuid4().hex}"
    types = t.type_opers_dim.select("id_type_oper", "direction", F.lit(True).alias("type_known"))
    parsed = parse_audit_params(t.log_users).where((F.col("params_status") == "ok") & (F.col("exec_state") == "executed"))
    executed = (parsed.select(*LOG_COLUMNS, "id_type_oper", "amount_oper").distinct().withColumnRenamed("idUser", "id_user")
                .join(types.drop("direction"), "id_type_oper", "left"))
    restorable = F.col("type_known").isNotNull() & F.col("amount_oper").isNotNull()
    # Grouping treats NULL users as equal, which a join would not.
    missing = (executed.where(restorable).select(*_OPERATION, F.lit(1).alias("n"))
               .unionByName(t.user_operations.select(*_OPERATION, F.lit(-1).alias("n")))
               .groupBy(*_OPERATION).agg(F.sum("n").alias("copies")).where(F.col("copies") > 0))
    rows = (missing.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .join(types, "id_type_oper"))
    aside = executed.where(~restorable).withColumnRenamed("id_user", "idUser")
    paths = {name: f"{folder}/{name}/{run}" for name in ("user_operations", "unrestorable_log")}
    with ThreadPoolExecutor(max_workers=2) as pool:
        setting_aside = pool.submit(_stored, aside, paths["unrestorable_log"], schemas.LOG_USERS)
        restored = _stored(_with_new_ids(rows, t.user_operations), paths["user_operations"], schemas.USER_OPERATIONS)
        setting_aside.result()
    tables = {"unrestorable_log": {"paths": [paths["unrestorable_log"]]}}
    days = days_of(restored)
    if days:
        tables["user_operations"] = published.with_rows(before.tables["user_operations"], paths["user_operations"])
        tables["daily_sums"] = restate_days(before, t.user_operations.unionByName(restored), t.users, days, f"{folder}/daily_sums/{run}")
    published.publish(spark, folder, before, tables)
    return restored


def run_reverse_operations(spark: SparkSession, data_dir: str, p_from="2026-03-14 00:00:00", p_to="2026-03-14 23:59:59",
                           id_type_oper: int = 1, at="2026-03-28 12:00:00") -> DataFrame:
    """Reverse one day's operations of a type in a fresh ledger folder."""
    folder = fresh_path(spark, "reverse_operations")
    open_folder(spark, folder, data_dir)
    return reverse_operations(spark, folder, p_from, p_to, id_type_oper, at)


def run_restore_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the journal of a fresh ledger folder from its audit log."""
    folder = fresh_path(spark, "restore_journal")
    open_folder(spark, folder, data_dir)
    return restore_journal(spark, folder)
