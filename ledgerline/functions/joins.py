"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_IN_TASK = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The proof is a count capped at ``max_rows + 1``, so it stays cheap however
    large the table is; beyond the bound the join falls back to a shuffle join
    chosen by the planner.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def provably_small(frames: list[DataFrame], max_rows: int) -> list[bool]:
    """For each frame, whether it holds at most ``max_rows`` rows, proven in one job.

    Each frame contributes at most ``max_rows + 1`` rows to a single counting
    job, so the proof costs little however large the frames are.
    """
    if not frames:
        return []
    tagged = [df.limit(max_rows + 1).select(F.lit(i).alias("_frame")) for i, df in enumerate(frames)]
    union = tagged[0]
    for part in tagged[1:]:
        union = union.unionAll(part)
    counts = {r["_frame"]: r["count"] for r in union.groupBy("_frame").count().collect()}
    return [counts.get(i, 0) <= max_rows for i in range(len(frames))]


def dealt_by(key: str, rows: int, *frames: DataFrame) -> list[DataFrame]:
    """The frames, of up to ``rows`` rows, dealt by ``key`` so that a task joining them gets about ``ROWS_IN_TASK`` of each at most.

    Spark sizes the tasks of its own shuffles by compressed bytes. Rows of an id and little else take so few of them that a
    task would get many millions to sort. With fewer partitions than the session's setting, Spark might shuffle them again.
    """
    tasks = max(rows // ROWS_IN_TASK + 1, int(frames[0].sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return [df.repartition(tasks, key) for df in frames]
