"""Tables that grow or are replaced: repeated runs add nothing, readers see whole versions."""

from __future__ import annotations

from pitchcast.plans.index_state import compact_documents, dated_documents
from pitchcast.plans.training import grow_training_set
from pitchcast.sources.versions import current_version, publish_version


def _lines(spark, path):
    return sorted(r["value"] for r in spark.read.text(path).collect())


def test_repeated_runs_add_no_training_row(spark, small_dir, tmp_path):
    root = str(tmp_path / "set")
    first = {tuple(r) for r in grow_training_set(spark, small_dir, root).collect()}
    lines = _lines(spark, root + "/files")
    assert len(lines) == len(first)
    # Resumed on its checkpoint, then with all topics read again.
    grow_training_set(spark, small_dir, root)
    assert _lines(spark, root + "/files") == lines
    (tmp_path / "set" / "checkpoint").rename(tmp_path / "old")
    assert {tuple(r) for r in grow_training_set(spark, small_dir, root).collect()} == first
    assert _lines(spark, root + "/files") == lines


def test_compacting_again_or_in_parts_changes_nothing(spark, small_dir, tmp_path):
    docs = dated_documents(spark, small_dir)
    whole = {tuple(r) for r in compact_documents(docs, str(tmp_path / "a")).collect()}
    assert {tuple(r) for r in compact_documents(docs, str(tmp_path / "a")).collect()} == whole
    for part in ("seq_no % 3 = 1", "seq_no % 3 = 0", "seq_no % 3 = 2"):
        result = compact_documents(docs.where(part), str(tmp_path / "b"))
    assert {tuple(r) for r in result.collect()} == whole


def test_readers_keep_their_version(spark, tmp_path):
    root = str(tmp_path)
    assert current_version(spark, root) is None
    first = publish_version(spark.range(3), root)
    publish_version(current_version(spark, root).union(spark.range(5)), root)
    assert first.count() == 3 and current_version(spark, root).count() == 8
