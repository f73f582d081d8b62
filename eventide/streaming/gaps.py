"""Per-caller call gaps on a live stream, with one value of state per caller.

Rows of a caller are applied in arrival order (``seq``): within a micro-batch
they are sorted, and batches arrive in order. ``gap_since_first`` stores the
first non-zero call time and never changes it; ``gap_since_previous``
replaces its state on every row and drops zero gaps. The state of a caller
lives as long as the query unless ``idle_timeout_ms`` (processing time)
removes callers that have been quiet that long.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

GAP_OUT = "seq bigint, call_out string, gap bigint"


def _gap_fn(first_only: bool):
    def apply(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        stored = state.get[0] if state.exists else None
        rows = pd.concat(list(batches)).sort_values("seq")
        seqs, gaps = [], []
        for seq, t in zip(rows["seq"], rows["call_time"]):
            t = int(t)
            if first_only:
                if stored:
                    seqs.append(int(seq))
                    gaps.append(abs(t - stored))
                elif t != 0:
                    stored = t
            else:
                if stored is not None and abs(t - stored) != 0:
                    seqs.append(int(seq))
                    gaps.append(abs(t - stored))
                stored = t
        if stored is not None:
            state.update((stored,))
        if seqs:
            yield pd.DataFrame({"seq": seqs, "call_out": [key[0]] * len(seqs), "gap": gaps})
    return apply


def _run(calls: DataFrame, first_only: bool) -> DataFrame:
    return (calls.select("seq", "call_out", "call_time").groupBy("call_out")
            .applyInPandasWithState(_gap_fn(first_only), GAP_OUT, "t bigint", "append",
                                    GroupStateTimeout.NoTimeout))


def stream_gap_since_first(calls: DataFrame) -> DataFrame:
    """Gap from each caller's first stored call time, per arriving call."""
    return _run(calls, True)


def stream_gap_since_previous(calls: DataFrame) -> DataFrame:
    """Non-zero gap to each caller's previous call, per arriving call."""
    return _run(calls, False)
