"""Learned and statistical views of the ledger, trained and applied on the cluster.

* ``denial_risk`` learns, from past postings, how likely a debit is to be
  refused for lack of funds, and scores requests with it;
* ``turnover_forecast`` extends each country's daily base-currency turnover by
  a least-squares trend fitted from per-country sums;
* ``amount_anomaly_scores`` scores each operation by its robust distance from
  the typical amount of its user and type;
* ``user_segments`` clusters users by activity, amounts, refusals and balance.

All fitting runs as Spark aggregations or MLlib estimators; nothing is
collected to the driver but model coefficients.
"""

from __future__ import annotations


from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.money import net_divide
from ledgerline.functions.timecols import day_of
from ledgerline.operators import posting
from ledgerline.operators.audit_log import parse_audit_params
from ledgerline.session import checkpointed


def _signed_log(c: F.Column) -> F.Column:
    return F.signum(c) * F.log1p(F.abs(c))


RISK_FEATURES = ["log_amount", "log_opening", "log_margin", "past_denials", "past_debits"]


def debit_examples(outcomes: DataFrame, users: DataFrame) -> DataFrame:
    """Debits that reached the funds check, with the label and what was known when the day began.

    That is the amount, the user's opening balance, and how many debits of earlier days they sent and were
    denied. The balance at the moment of the decision would give the answer away, so it isn't used.
    """
    debits = (outcomes.filter((F.col("direction") == -1) & F.col("balance_before").isNotNull()
                              & F.col("amount_oper").isNotNull())
              .select("request_id", "id_user", "dt", "amount_oper", day_of(F.col("dt")).alias("_day"),
                      (F.col("exec_state") == posting.DENIED).cast("double").alias("label")))
    earlier = Window.partitionBy("id_user").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    past = (debits.groupBy("id_user", "_day").agg(F.count("*").alias("n"), F.sum("label").alias("denied"))
            .select("id_user", "_day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n"),
                    F.coalesce(F.sum("denied").over(earlier), F.lit(0.0)).alias("_denied")))
    amount, opening = (F.col(c).cast("double") for c in ("amount_oper", "user_balance"))
    return (debits.join(past, ["id_user", "_day"]).join(users.select("id_user", "user_balance"), "id_user")
            .select("request_id", "id_user", "dt", "amount_oper", "label", _signed_log(amount).alias("log_amount"),
                    _signed_log(opening).alias("log_opening"), _signed_log(opening - amount).alias("log_margin"),
                    ((F.col("_denied") + 0.5) / (F.col("_n") + 1)).alias("past_denials"),
                    F.log1p("_n").alias("past_debits")))


def denial_risk(requests: DataFrame, users: DataFrame, type_opers: DataFrame) -> DataFrame:
    """Probability that each debit is refused for lack of funds, from a logistic model.

    The model is fitted on the first four fifths of the debits by time and applied to all; ``held_out`` marks the later
    ones, which it never saw and on which its accuracy can be measured.
    """
    examples = checkpointed(debit_examples(posting.posting_outcomes(requests, users, type_opers), users))
    seconds = F.unix_timestamp(F.col("dt").cast("timestamp"))
    cut = examples.agg(F.percentile_approx(seconds, 0.8)).first()[0]
    later = F.coalesce(seconds > F.lit(cut), F.lit(False))
    known = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features").transform(examples.filter(~later))
    risk = F.lit(0.0)
    if cut is not None:
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(known)
        risk = sum((F.lit(float(c)) * F.col(f) for c, f in zip(model.coefficients, RISK_FEATURES)), F.lit(float(model.intercept)))
    return examples.select("request_id", "id_user", "dt", "amount_oper", (1 / (1 + F.exp(-risk))).alias("denial_probability"),
                           (risk > 0).cast("int").alias("predicted_denied"), F.col("label").cast("int").alias("denied"),
                           later.alias("held_out"))


def daily_country_turnover(ops: DataFrame, users: DataFrame, countries: DataFrame, currencies: DataFrame) -> DataFrame:
    """Base-currency turnover per country name and day, operations of unknown types included."""
    valued = (ops.select("dt", "id_user", "amount_oper").join(users.select("id_user", "id_currency", "id_country"), "id_user")
              .join(currencies.select("id_currency", "base_rate"), "id_currency")
              .join(countries.select("id_country", "name_country"), "id_country")
              .withColumn("net", net_divide(F.col("amount_oper"), F.col("base_rate"))))
    return (valued.groupBy("name_country", day_of(F.col("dt")).alias("dt_date"))
            .agg(F.sum("net").alias("turnover")))


def turnover_forecast(ops: DataFrame, users: DataFrame, countries: DataFrame, currencies: DataFrame,
                      horizon: int = 7) -> DataFrame:
    """Each country's daily base-currency turnover for the ``horizon`` days after the history.

    Per country a line turnover = a + b * day is fitted by least squares from
    five sums (a partial aggregate), and evaluated on the following days; a
    country with one day of history gets a flat forecast.
    """
    daily = daily_country_turnover(ops, users, countries, currencies).filter(
        F.col("turnover").isNotNull())
    last_day = daily.agg(F.max("dt_date").alias("d")).first()["d"]
    if last_day is None:
        return daily.select(F.col("name_country").alias("country_name"), "dt_date",
                            F.col("turnover").cast("double").alias("forecast")).limit(0)
    x = F.datediff(F.col("dt_date"), F.lit(last_day)).cast("double")
    y = F.col("turnover").cast("double")
    fits = daily.groupBy("name_country").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
    denominator = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denominator) \
        .otherwise(F.lit(0.0))
    fits = fits.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    days = F.sequence(F.lit(1), F.lit(horizon))
    ahead = fits.select("name_country", "slope", "intercept", F.explode(days).alias("k"))
    return ahead.select(F.col("name_country").alias("country_name"),
                        F.date_add(F.lit(last_day), F.col("k")).alias("dt_date"),
                        (F.col("intercept") + F.col("slope") * F.col("k")).alias("forecast"))


def amount_anomaly_scores(ops: DataFrame, users: DataFrame, threshold: float = 3.5,
                          min_rows: int = 5) -> DataFrame:
    """A robust z-score of each operation's amount within its user and type.

    The score is |amount - median| / (1.4826 * MAD), or, where the median
    absolute deviation is zero, the deviation over 1.2533 times the mean
    absolute deviation. Medians come from mergeable quantile summaries per
    (user, type), so a busy user is summarised map-side. The summaries are stored
    before operations join them: adaptive execution then splits the operations of
    a busy user over tasks, which it can't do next to an aggregate. Only groups
    with at least ``min_rows`` operations can flag an anomaly.
    """
    group = ["id_user", "id_type_oper"]
    rows = ops.select("id_operation", "id_user", "id_type_oper", "dt", "amount_oper")
    known = rows.join(users.select("id_user"), "id_user", "left_semi")
    amount = F.col("amount_oper").cast("double")
    medians = checkpointed(known.groupBy(*group).agg(
        F.percentile_approx(amount, 0.5, 1000).alias("median"), F.count(F.lit(1)).alias("group_rows")))
    deviation = F.abs(amount - F.col("median"))
    spreads = checkpointed(rows.join(medians, group).groupBy(*group).agg(
        F.first("median").alias("median"), F.first("group_rows").alias("group_rows"),
        F.percentile_approx(deviation, 0.5, 1000).alias("mad"), F.avg(deviation).alias("mean_deviation")))
    scored = rows.join(spreads, group)  # holds known users only
    scale = (F.when(F.col("mad") > 0, F.col("mad") * 1.4826)
             .otherwise(F.col("mean_deviation") * 1.2533))
    score = F.when(scale > 0, deviation / scale).otherwise(F.lit(0.0))
    flagged = (score > threshold) & (F.col("group_rows") >= min_rows)
    return scored.select("id_operation", "id_user", "id_type_oper", "dt", "amount_oper", "group_rows",
                         "median", "mad", score.alias("score"), flagged.alias("is_anomaly"))


def user_features(ops: DataFrame, users: DataFrame, log: DataFrame) -> DataFrame:
    activity = ops.groupBy("id_user").agg(
        F.count(F.lit(1)).alias("operations"),
        F.avg(F.abs(F.col("amount_oper").cast("double"))).alias("mean_amount"),
        F.count_distinct(day_of(F.col("dt"))).alias("active_days"))
    refusals = (parse_audit_params(log)
                .filter((F.col("params_status") == "ok") & F.col("exec_state").isin("denied", "error"))
                .groupBy(F.col("idUser").alias("id_user")).agg(F.count(F.lit(1)).alias("refusals")))
    return (users.select("id_user", "user_balance")
            .join(activity, "id_user", "left").join(refusals, "id_user", "left")
            .select("id_user",
                    F.log1p(F.coalesce(F.col("operations"), F.lit(0)).cast("double")).alias("f_operations"),
                    F.log1p(F.coalesce(F.col("mean_amount"), F.lit(0.0))).alias("f_amount"),
                    F.log1p(F.coalesce(F.col("active_days"), F.lit(0)).cast("double")).alias("f_days"),
                    F.log1p(F.coalesce(F.col("refusals"), F.lit(0)).cast("double")).alias("f_refusals"),
                    _signed_log(F.coalesce(F.col("user_balance").cast("double"), F.lit(0.0))).alias("f_balance")))


def user_segments(ops: DataFrame, users: DataFrame, log: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Behaviour segments of users from k-means on standardised activity features."""
    features = checkpointed(user_features(ops, users, log))
    columns = ["f_operations", "f_amount", "f_days", "f_refusals", "f_balance"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")])
    model = pipeline.fit(features)
    return model.transform(features).select("id_user", "segment", *columns)


__all__ = ["denial_risk", "turnover_forecast", "amount_anomaly_scores", "user_segments"]
