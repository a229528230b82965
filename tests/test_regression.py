"""The price model against a brute-force least-squares fit in NumPy."""

from __future__ import annotations

import numpy as np

from tidelake.plans import regression as m

from conftest import assert_same_rows, duck


def _numpy_fit(tables):
    split = duck(tables, f"SELECT p.*, s.split FROM ({m.CAR_TRAINING_PREP_SQL}) p "
                         f"JOIN ({m.CAR_TRAIN_TEST_SPLIT_SQL}) s USING (row_id)")
    train = split[split.split == "train"]
    names, cols = list(m.NUMERIC), [train[c].to_numpy(float) for c in m.NUMERIC]
    for c in m.CATEGORICAL:
        for level in sorted(train[c].unique())[1:]:
            names.append(f"{c}={level}")
            cols.append((train[c] == level).to_numpy(float))
    x = np.column_stack([np.ones(len(train))] + cols)
    beta, *_ = np.linalg.lstsq(x, train["price"].to_numpy(float), rcond=None)
    return split, names, beta


def test_prep_and_split_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(m.car_training_prep(spark, tables), duck(tables, m.CAR_TRAINING_PREP_SQL))
        assert_same_rows(m.car_train_test_split(spark, tables), duck(tables, m.CAR_TRAIN_TEST_SPLIT_SQL))


def test_fit_scores_and_metrics_equal_least_squares(spark, sf001):
    split, names, beta = _numpy_fit(sf001)
    got = dict(m.car_price_coefficients(spark, sf001).collect())
    want = dict(zip(["intercept"] + names, beta))
    assert set(got) == set(want)
    test = split[split.split == "test"]
    x = np.column_stack([np.ones(len(test))] + [test[c].to_numpy(float) for c in m.NUMERIC] + [
        (test[n.split("=")[0]] == n.split("=", 1)[1]).to_numpy(float) for n in names[len(m.NUMERIC):]])
    pred = x @ beta
    got_pred = {r.row_id: r.prediction for r in m.car_price_predictions(spark, sf001).collect()}
    want_pred = dict(zip(test.row_id, pred))
    assert set(got_pred) == set(want_pred)
    for k, v in want_pred.items():
        assert abs(got_pred[k] - v) <= 1e-6 * max(1.0, abs(v))
    y = test.price.to_numpy(float)
    e = y - pred
    r = m.car_price_regression(spark, sf001).first()
    assert r.train_rows == (split.split == "train").sum() and r.test_rows == len(test)
    assert abs(r.mae - np.abs(e).mean()) < 1e-6 * max(1, abs(r.mae))
    assert abs(r.rmse - np.sqrt((e ** 2).mean())) < 1e-6 * max(1, r.rmse)
    rse = (e ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert abs(r.rse - rse) < 1e-8 and abs(r.r2 - (1 - rse)) < 1e-8
    assert abs(r.rae - np.abs(e).sum() / np.abs(y - y.mean()).sum()) < 1e-8


def test_metrics_on_known_values(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 2.0), (3, 3.0, 4.0)], "row_id long, price double, prediction double")
    r = m.evaluate_regression(df).first()
    assert round(r.mae, 4) == 0.3333 and round(r.rmse, 4) == 0.5774
    assert r.rse == 0.5 and r.rae == 0.5 and r.r2 == 0.5
