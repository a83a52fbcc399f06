"""Models on held-out trips and other years, against NumPy fits on the same tables."""

import hashlib
import math

import duckdb
import numpy as np
import pytest

from farelens.operators.moments import fit_parts, store_moments
from farelens.operators.robust import fit_robust
from farelens.plans import holdouts, study, tips

TIPS = {
    2009: ("yellow_2009", "Payment_Type = 'CREDIT'", "Trip_Distance, Passenger_Count, Tip_Amt", "Trip_Pickup_DateTime, Trip_Dropoff_DateTime"),
    2011: ("yellow_2011", "payment_type = 'CRD'", "trip_distance, passenger_count, tip_amount", "pickup_datetime, dropoff_datetime"),
    2018: ("yellow_trips", "payment_type = 1 AND vintage = 2018", "trip_distance, passenger_count, tip_amount", "tpep_pickup_datetime, tpep_dropoff_datetime"),
    2020: ("yellow_trips", "payment_type = 1 AND vintage = 2020", "trip_distance, passenger_count, tip_amount", "tpep_pickup_datetime, tpep_dropoff_datetime"),
}
PAYMENTS = {
    2015: ("green_2015", "Payment_type IN (1, 2)", "Trip_distance, Passenger_count, Payment_type", "lpep_pickup_datetime, Lpep_dropoff_datetime"),
    **{year: ("green_trips", f"payment_type IN (1, 2) AND vintage = {year}", "trip_distance, passenger_count, payment_type",
              "lpep_pickup_datetime, lpep_dropoff_datetime") for year in (2017, 2019, 2020)},
}


def numbers(root, seed, table, where, columns, times):
    """Complete rows as doubles, and each one's draw from the digest of its times."""
    stamps = ", ".join(f"epoch_us({t.strip()})" for t in times.split(","))
    rows = duckdb.sql(f"SELECT {columns}, {stamps} FROM '{root}/{table}.parquet' WHERE {where}").fetchall()
    rows = [r for r in rows if all(v is not None and not math.isnan(v) for v in r[:-2])]
    draws = [int(hashlib.md5(f"{seed}:{r[-2]}:{r[-1]}".encode()).hexdigest()[:8], 16) / 2**32 for r in rows]
    return np.array([r[:-2] for r in rows], float).reshape(len(rows), -1), np.array(draws)


def least_squares(x, y):
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]


def predicted(b, x):
    return b[0] + x @ b[1:]


def logistic(x, y):
    """Newton steps, halved while they make the likelihood worse."""
    x = np.column_stack([np.ones(len(x)), x])
    loss = lambda b: np.logaddexp(0, x @ b).sum() - y @ (x @ b)
    b = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ b))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
        while loss(b + step) > loss(b) + 1e-9 and np.abs(step).max() > 1e-13:
            step = step / 2
        b = b + step
    return b


def near(a, b):
    return (a is None and b is None) or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_tip_models_on_held_out_trips(spark, root):
    found = {r.vintage: r for r in holdouts.tip_model_holdout(spark, root).collect()}
    assert set(found) == set(TIPS)
    for year, source in TIPS.items():
        rows, draws = numbers(root, 1, *source)
        train, held = rows[draws >= 0.1], rows[draws < 0.1]
        errors = held[:, 2] - predicted(least_squares(train[:, :2], train[:, 2]), held[:, :2])
        row = found[year]
        assert (row.n_training, row.n_holdout) == (len(train), len(held))
        assert near(row.rmse, float(np.sqrt((errors**2).mean())))
        assert near(row.r2, 1 - float((errors**2).sum() / ((held[:, 2] - held[:, 2].mean()) ** 2).sum()))


def test_tip_models_on_other_years(spark, root):
    found = {(r.fit_vintage, r.eval_vintage): r for r in holdouts.tip_model_transfer(spark, root).collect()}
    rows = {year: numbers(root, 1, *source)[0] for year, source in TIPS.items()}
    assert len(found) == 16
    for fit, fitted in rows.items():
        model = least_squares(fitted[:, :2], fitted[:, 2])
        for year, scored in rows.items():
            errors, row = scored[:, 2] - predicted(model, scored[:, :2]), found[fit, year]
            assert row.n == len(scored) and near(row.rmse, float(np.sqrt((errors**2).mean()))) and near(row.mae, float(np.abs(errors).mean()))


def test_cash_probabilities_against_held_out_shares(spark, root):
    found = {(r.vintage, r.band): r for r in holdouts.payment_model_calibration(spark, root).collect()}
    expected = {}
    for year, source in PAYMENTS.items():
        rows, draws = numbers(root, 1, *source)
        train, held = rows[draws >= 0.1], rows[draws < 0.1]
        p = 1 / (1 + np.exp(-predicted(logistic(train[:, :2], train[:, 2] - 1), held[:, :2])))
        bands = np.minimum(np.floor(10 * p), 9).astype(int)
        for band in set(bands.tolist()):
            mine = bands == band
            expected[year, band] = int(mine.sum()), float(p[mine].mean()), float((held[mine, 2] == 2).mean())
    assert set(found) == set(expected)
    for key, (n, mean_p, cash) in expected.items():
        assert found[key].n == n and near(found[key].mean_p, mean_p) and near(found[key].cash_share, cash)


def test_study_metrics_on_held_out_trips(spark, root):
    found = {r.fleet: r for r in holdouts.study_holdout_metrics(spark, root).collect()}
    columns = "passenger_count, trip_distance, total_amount, payment_type, fare_amount, tip_amount"
    for fleet, prefix in (("green", "lpep"), ("yellow", "tpep")):
        rows, draws = numbers(root, 1111, f"{fleet}_trips", "true", columns, f"{prefix}_pickup_datetime, {prefix}_dropoff_datetime")
        train, test, row = rows[draws < 0.1], rows[draws >= 0.1], found[fleet]
        assert (row.n_training, row.n_test) == (len(train), len(test))
        for column, most, people, got in ((1, 100, 100, row.rmse_distance), (2, 500, 10, row.rmse_total)):
            kept = train[(train[:, 0] > 0) & (train[:, 0] < people) & (train[:, column] > 0) & (train[:, column] < most)]
            errors = test[:, column] - predicted(least_squares(kept[:, :1], kept[:, column]), test[:, :1])
            assert near(got, float(np.sqrt((errors**2).mean())))
        two = train[np.isin(train[:, 3], (1, 2))]
        p = predicted(logistic(two[:, 2:3], two[:, 3] - 1), test[:, 2:3])
        truth, guess = test[:, 3], np.where(p > 0, 2, 1)
        assert near(row.accuracy, float((truth == guess).mean())) and near(row.weighted_recall, row.accuracy)
        precision = f1 = 0.0
        for kind in set(truth):
            hit, share = ((truth == kind) & (guess == kind)).sum(), (truth == kind).mean()
            precision += share * hit / max(1, (guess == kind).sum())
            f1 += share * 2 * hit / ((truth == kind).sum() + (guess == kind).sum())
        assert near(row.weighted_precision, float(precision)) and near(row.weighted_f1, float(f1))
        cash, card = np.sort(p[truth == 2]), np.sort(p[truth == 1])
        wins = (np.searchsorted(card, cash) + np.searchsorted(card, cash, "right")).sum() / 2
        assert near(row.auc, float(wins / len(cash) / len(card)))


def test_tip_models_grow_with_each_file(spark, root, tmp_path):
    found = {r.through_vintage: r for r in tips.tip_models_incremental(spark, root, output=str(tmp_path / "moments")).collect()}
    again = {r.through_vintage: r for r in tips.tip_models_incremental(spark, root, output=str(tmp_path / "moments")).collect()}
    assert found == again
    rows = np.zeros((0, 3))
    for year, source in TIPS.items():
        rows = np.concatenate([rows, numbers(root, 1, *source)[0]])
        model, row = least_squares(rows[:, :2], rows[:, 2]), found[year]
        errors = rows[:, 2] - predicted(model, rows[:, :2])
        assert row.n == len(rows) and near(row.rmse, float(np.sqrt((errors**2).mean())))
        assert all(map(near, (row.intercept, row.distance_slope, row.passengers_slope), map(float, model)))


def test_a_new_file_reads_no_earlier_trips(spark, tmp_path):
    first, second = ([(float(i % 7), float(i * i % 11), 1.0 + i % 5) for i in range(n, n + 40)] for n in (0, 100))
    for name, rows in (("a", first), ("b", first), ("b", second)):
        store_moments(spark.createDataFrame(rows, "x double, z double, y double"), "y", ["x", "z"], str(tmp_path), name)
    both = np.array(first + second)
    fits = fit_parts(spark, "y", ["x", "z"], str(tmp_path), ["a", "b"])
    assert np.allclose(fits[1][0].estimate, least_squares(both[:, :2], both[:, 2])) and fits[1][0].n == 80


def huber_loss(line, x, y, k):
    r = np.abs(y - line[0] - line[1] * x)
    return np.where(r <= k, r * r / 2, k * r - k * k / 2).sum()


def test_robust_lines_minimise_the_loss(spark, root):
    found = {(r.fleet, r.model): r for r in study.robust_trip_fits(spark, root).collect()}
    columns = "passenger_count, trip_distance, total_amount, payment_type, fare_amount, tip_amount"
    for fleet, prefix in (("green", "lpep"), ("yellow", "tpep")):
        rows, _ = numbers(root, 1, f"{fleet}_trips", "true", columns, f"{prefix}_pickup_datetime, {prefix}_dropoff_datetime")
        for model, column in (("distance", 1), ("total", 2)):
            row, x, y = found[fleet, model], rows[:, 0], rows[:, column]
            assert row.n == len(rows) and near(row.scale, float(1.4826 * np.median(np.abs(y - np.median(y)))))
            best, k = huber_loss((row.intercept, row.slope), x, y, 1.345 * row.scale), 1.345 * row.scale
            pull = np.clip(y - row.intercept - row.slope * x, -k, k)
            assert abs(pull.sum()) < 1e-6 * k * len(y) and abs((pull * x).sum()) < 1e-6 * k * len(y)
            assert all(best <= huber_loss((row.intercept + a, row.slope + b), x, y, k) for a in (-0.01, 0, 0.01) for b in (-0.01, 0, 0.01))


def test_absurd_rows_barely_move_a_robust_line(spark):
    rows = [("a", float(i % 5), 2.0 + 3 * (i % 5) + (i % 3 - 1) * 0.1) for i in range(300)] + [("a", 4.0, 1e6)] * 3
    rows += [("flat", 1.0, float(i)) for i in range(9)] + [("still", float(i), 5.0) for i in range(9)]
    fits = fit_robust(spark.createDataFrame(rows, "g string, x double, y double"), ["g"], "x", "y")
    assert np.allclose(fits[("a",)][2:], (2, 3), atol=0.1)
    assert fits[("flat",)][2:] == (None, None) and fits[("still",)][1:] == (0.0, None, None)
