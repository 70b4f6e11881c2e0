"""The prediction index reduced to each player's newest projections.

The index only grows: each serving run adds documents, and a replay adds old ones again. An entry
holds a player's newest goal document and newest assist document. Entries merge with entries, so
the state so far and new documents go through the same step, in any order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.rates import TARGETS, Target


def with_write_times(docs: DataFrame, writes: DataFrame) -> DataFrame:
    """Documents with ``seq_no``, ``snapshot_at`` and ``model_version`` of their write. Those
    without a write, and writes of documents no longer in the index, are left out."""
    return docs.join(writes.select("doc_id", "seq_no", "snapshot_at", "model_version"), "doc_id")


def entries(docs: DataFrame) -> DataFrame:
    """An entry per document that names a player; ``docs`` as from :func:`with_write_times`."""
    def newest(t: Target):
        document = F.struct("snapshot_at", "seq_no", t.index_actual, t.index_expected,
                            t.index_prediction)
        return F.when(F.col(t.index_prediction).isNotNull(), document).alias(t.name)

    return docs.where("Giocatore is not null").select(
        "Squadra", "Giocatore", *(newest(t) for t in TARGETS))


def merge_entries(rows: DataFrame) -> DataFrame:
    """One entry per club and player with its newest document of each kind: the latest snapshot,
    then the last write. Players without a document of either kind are left out."""
    merged = rows.groupBy("Squadra", "Giocatore").agg(
        *(F.max(t.name).alias(t.name) for t in TARGETS))
    return merged.where(" or ".join(f"{t.name} is not null" for t in TARGETS))


def flat_entries(merged: DataFrame) -> DataFrame:
    """Entries as plain columns: per kind its snapshot time, then the document's fields."""
    return merged.select("Squadra", "Giocatore", *(
        F.col(t.name)[field].alias(name) for t in TARGETS for field, name in (
            ("snapshot_at", f"{t.name}_at"), (t.index_actual, t.index_actual),
            (t.index_expected, t.index_expected), (t.index_prediction, t.index_prediction))))
