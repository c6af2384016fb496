"""The JSON payload of audit log rows: writing and reading it.

Written form is fixed: keys ordered by length, then alphabetically; pairs
separated by ", " and key from value by ": "; strings double-quoted; money as a
number with exactly two decimals; integers plain; NULL as null. An executed
request logs exec_state, amount_oper, id_type_oper, balance_after and
balance_before; a refused one logs error, exec_state, amount_oper and
id_type_oper.

Reading accepts any valid JSON object: key order and white space do not matter,
money may be a number or a string holding one (rounded half-up to two
decimals), unknown keys are ignored, and an absent key or JSON null reads as
NULL. A payload that is not a valid JSON object is marked ``invalid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import MONEY

PARSED_FIELDS = (
    ("exec_state", T.StringType()),
    ("error", T.StringType()),
    ("amount_oper", MONEY),
    ("id_type_oper", T.IntegerType()),
    ("balance_before", MONEY),
    ("balance_after", MONEY),
)
_OPENS_OBJECT = r"\A[ \t\r\n]*\{"
_FLAT_OBJECT = _OPENS_OBJECT + r"[^{}]*\}[ \t\r\n]*\z"


def _json_text(value: Column) -> Column:
    """A JSON value as text: strings quoted and escaped, numbers plain, NULL as null."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def _quoted(value: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(value, r"\\", r"\\\\"), '"', r'\\"')
    return F.when(value.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))


def _pairs(*pairs: tuple[str, Column]) -> Column:
    parts = []
    for i, (key, text) in enumerate(pairs):
        parts.append(F.lit(("" if i == 0 else ", ") + f'"{key}": '))
        parts.append(text)
    return F.concat(F.lit("{"), *parts, F.lit("}"))


def executed_payload(amount: Column, id_type_oper: Column, balance_after: Column,
                     balance_before: Column) -> Column:
    return _pairs(("exec_state", F.lit('"executed"')),
                  ("amount_oper", _json_text(amount)),
                  ("id_type_oper", _json_text(id_type_oper)),
                  ("balance_after", _json_text(balance_after)),
                  ("balance_before", _json_text(balance_before)))


def refused_payload(error: Column, exec_state: Column, amount: Column, id_type_oper: Column) -> Column:
    return _pairs(("error", _quoted(error)),
                  ("exec_state", _quoted(exec_state)),
                  ("amount_oper", _json_text(amount)),
                  ("id_type_oper", _json_text(id_type_oper)))


def with_payload(log: DataFrame) -> DataFrame:
    """The log with ``payload``, the JSON object in ``Params``, NULL where that isn't one whole object.

    Parsing is what reading the log costs. The payload comes out of ``explode``, so that filters on its fields read the parsed
    value; Spark would repeat a plain expression in each of them.
    """
    params = F.col("Params")
    # The parser stops after the first value; wrapped in a list and in an object, text after it breaks the syntax. An object
    # without inner braces can only end with the text.
    whole = F.when(params.rlike(_FLAT_OBJECT), F.lit(True)).otherwise(
        params.rlike(_OPENS_OBJECT) & F.try_parse_json(F.concat(F.lit("["), params, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), params, F.lit("}"))).isNotNull())
    return log.select("*", F.explode(F.array(F.when(whole, F.try_parse_json(params)))).alias("payload"))


def payload_fields() -> list[Column]:
    """params_status plus the typed fields of a log ``with_payload``, NULL unless the status is ``ok``."""
    status = (F.when(F.col("Params").isNull(), F.lit("null"))
              .when(F.col("payload").isNotNull(), F.lit("ok"))
              .otherwise(F.lit("invalid")))
    return [status.alias("params_status"),
            *[F.try_variant_get("payload", f"$.{name}", kind.simpleString()).alias(name) for name, kind in PARSED_FIELDS]]
