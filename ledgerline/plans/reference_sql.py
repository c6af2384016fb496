"""Reference SQL that states what a query returns, used to test the Spark jobs.

Each ``<query>.sql`` file in the ``sql`` folder beside the plan modules is DuckDB SQL over the ledger
tables registered as views under their own names, with the query's standard
arguments. DuckDB divides decimals as doubles, so the divided net value is
written with integer arithmetic: for an amount of A cents and a rate of R
hundred-thousandths, the net in millionths is A * 10^9 / R rounded half away
from zero. ``{decided_requests}`` stands for the posting decisions in ``parts``, on which several queries build.
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql_names() -> list[str]:
    if not os.path.isdir(_HERE):
        return []
    return sorted(name[:-4] for name in os.listdir(_HERE) if name.endswith(".sql"))


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as handle:
        text = handle.read()
    with open(os.path.join(_HERE, "parts", "decided_requests.sql"), encoding="utf-8") as handle:
        return text.replace("{decided_requests}", handle.read().rstrip())
