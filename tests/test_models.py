"""Least-squares projection models: recovery, empty input, store and reload."""

from __future__ import annotations

import pytest

from pitchcast.functions.rates import GOALS
from pitchcast.operators import models


def _features(spark, rows):
    return spark.createDataFrame(rows, "played int, goals int, xg double")


def test_fit_matches_closed_form(spark):
    rows = [(p, g, x) for p, g, x in [(10, 1, 2.0), (20, 5, 4.5), (25, 9, 7.0), (30, 3, 6.0),
                                      (12, 0, 0.5), (38, 14, 12.0), (0, 2, 1.0), (5, None, 1.0)]]
    df = _features(spark, rows)
    m = models.fit(df, GOALS)
    import numpy as np
    used = [(p, g, x) for p, g, x in rows if p and p > 0 and g is not None]
    a = np.array([[1.0, g, x / (p + 1e-6)] for p, g, x in used])
    y = np.array([g + (x / p) * (38 - p) for p, g, x in used])
    b0, w1, w2 = np.linalg.lstsq(a, y, rcond=None)[0]
    assert (m.intercept, m.weight_actual, m.weight_rate) == pytest.approx((b0, w1, w2), rel=1e-8)
    summary = models.summarise(spark, df, [m]).first()
    assert summary.rows_used == 6 and summary.rows_left_out == 2


def test_empty_training_set_fails_clearly(spark):
    with pytest.raises(models.EmptyTrainingSet):
        models.fit(_features(spark, [(0, 1, 1.0), (None, 1, 1.0)]), GOALS)


def test_saved_model_predicts_the_same(spark, tmp_path_factory):
    df = _features(spark, [(10, 1, 2.0), (20, 5, 4.5), (25, 9, 7.0), (30, 3, 6.0)])
    m = models.fit(df, GOALS)
    path = spark.conf.get("spark.checkpoint.dir") + "/test_model_goals"
    models.save(m, path)
    again = models.load(path, GOALS)
    assert (again.intercept, again.weight_actual, again.weight_rate) == (
        m.intercept, m.weight_actual, m.weight_rate)
