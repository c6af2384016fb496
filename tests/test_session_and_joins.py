"""Session helpers and the size-checked broadcast."""

from __future__ import annotations

import contextlib
import io

from ledgerline.functions.joins import bounded_broadcast, provably_small
from ledgerline.session import fresh_path, shared_dir


def test_small_frames_are_proven_small_and_large_ones_are_not(spark):
    small, large = spark.range(5), spark.range(1000)
    assert provably_small([small, large, small.limit(0)], 10) == [True, False, True]
    assert bounded_broadcast(large, 10) is large
    joined = large.join(bounded_broadcast(small, 10), "id")
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        joined.explain()
    assert "BroadcastHashJoin" in buffer.getvalue()


def test_fresh_paths_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    first, second = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second
