"""Joining rows with per-group summaries, which are few compared with the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Summaries of up to this many bytes are sent to every task; larger ones are joined by shuffling. Only the
#: way of joining depends on it, never the result.
BROADCAST_BYTES = 10 << 20


def join_groups(rows: DataFrame, summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """``rows`` with the other columns of ``summaries``, matched on ``by``; null matches null.

    With small summaries the rows stay where they are, so a group of any size needs no shuffle.
    """
    kept = summaries.persist()
    try:
        size = kept.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
        if size <= BROADCAST_BYTES:
            summaries = F.broadcast(rows.sparkSession.createDataFrame(kept.collect(), summaries.schema))
    finally:
        kept.unpersist()
    named = summaries.withColumnsRenamed({c: f"_of_{c}" for c in by})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by]
    return rows.join(named, reduce(lambda a, b: a & b, same)).drop(*[f"_of_{c}" for c in by])
