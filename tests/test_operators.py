"""Small hand-built cases for the operators, with values worked out by hand or by rule.

Every row in these tests is made up for the test, including the odd payment
and licence codes.
"""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.functions.predicates import DISTANCE_MODEL, SCATTER, TOTAL_MODEL
from farelens.functions.recode import provider_name, shared_ride_label
from farelens.operators.cleaning import TASKS_PER_SPLIT, distinct_rows, drop_incomplete_rows, filter_card_payments, filter_preset
from farelens.operators.linear import fit_linear
from farelens.operators.logistic import fit_logistic
from farelens.operators.metrics import class_metrics, confusion_table, exact_auc, rmse
from farelens.operators.profiling import (approx_quartiles, correlation_matrix, describe_columns,
                                          describe_table, numeric_summary)
from farelens.operators.ranking import exact_quantiles
from farelens.operators.tdist import t_two_sided_p


def test_drop_incomplete_rows_removes_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert drop_incomplete_rows(df, ["x"]).count() == 1


def test_presets_use_strict_bounds(spark):
    pts = [(0, 1.0), (1, 0.0), (1, 1.0), (9, 99.9), (10, 1.0), (1, 100.0), (None, 1.0)]
    df = spark.createDataFrame(pts, "passenger_count int, trip_distance double")

    def kept(preset):
        return sorted(tuple(r) for r in filter_preset(df, preset).collect())

    assert kept(SCATTER) == [(1, 1.0), (9, 99.9)]
    assert kept(DISTANCE_MODEL) == [(1, 1.0), (9, 99.9), (10, 1.0)]
    total = spark.createDataFrame([(1, 499.99), (1, 500.0), (0, 10.0)], "passenger_count int, total_amount double")
    assert filter_preset(total, TOTAL_MODEL).count() == 1


def test_card_match_is_exact(spark):
    df = spark.createDataFrame([("CREDIT",), ("Credit",), ("CREDIT ",), (None,)], "p string")
    assert [r.p for r in filter_card_payments(df, "p", "CREDIT").collect()] == ["CREDIT"]


def test_recodes(spark):
    codes = ["HV0002", "HV0003", "HV0004", "HV0005", "HV0009", "hv0005", "HV0003 ", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(provider_name("c")).collect()]
    assert got == ["Juno", "Uber", "Via", "Lyft", "HV0009", "hv0005", "HV0003 ", None]
    flags = spark.createDataFrame([(1,), (0,), (None,), (7,)], "f int")
    got = [r[0] for r in flags.select(shared_ride_label("f")).collect()]
    assert got == ["Shared Ride", "Non Shared Ride", None, "Non Shared Ride"]


def test_quartiles_interpolate_exactly(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("a", None), ("a", float("nan"))],
                               "g string, x double")
    row = numeric_summary(df, ["g"], ["x"]).collect()[0]
    assert (row.q1, row.median, row.q3) == (1.75, 2.5, 4.75)
    assert (row.min, row.max, row.mean, row.n, row.missing) == (1.0, 10.0, 4.0, 4, 2)
    approx = approx_quartiles(df, ["g"], ["x"]).collect()[0]
    assert (approx.q1, approx.median, approx.q3) == (1.0, 2.0, 3.0)


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_exact_quantiles_match_numpy_with_ties_and_null_groups(spark, buckets):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), float(rnd.randint(0, 40))) for _ in range(600)]
    rows += [("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p10": 0.1, "q1": 0.25, "median": 0.5, "p99": 0.99}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, buckets=buckets).collect()}
    for g in ("a", "b", None, "c"):
        vals = np.array([v for k, v in rows if k == g])
        for name, p in probs.items():
            assert math.isclose(got[g][name], float(np.quantile(vals, p)), abs_tol=1e-12)
        assert got[g].n == len(vals)


def test_correlation_matrix(spark):
    rows = [(x, y, 3) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])]
    df = spark.createDataFrame(rows, "x int, y int, k int")
    got = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, [], ["x", "y", "k"]).collect()}
    assert math.isclose(got[("x", "y")], 0.7745966692414834, rel_tol=1e-12)
    assert got[("x", "y")] == got[("y", "x")]
    assert got[("x", "x")] == 1.0
    assert got[("x", "k")] is None and got[("k", "k")] is None


def test_linear_fit_statistics(spark):
    df = spark.createDataFrame([("g", float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])],
                               "g string, x double, y double")
    fit = fit_linear(df, ["g"], "y", ["x"]).fits[("g",)]
    expected = {"estimate": [2.2, 0.6], "std_error": [0.938083, 0.282843],
                "t_value": [2.345208, 2.121320], "p_value": [0.100743, 0.124027]}
    for field, values in expected.items():
        for got, want in zip(getattr(fit, field), values):
            assert math.isclose(got, want, abs_tol=1e-6)
    models = fit_linear(df, ["g"], "y", ["x"])
    err = rmse(df, ["g"], "y", models.prediction()).collect()[0]
    assert math.isclose(err.rmse, 0.692820, abs_tol=1e-6)


def test_linear_fit_not_unique(spark):
    df = spark.createDataFrame([("g", 1.0, 2.0), ("g", 1.0, 3.0), ("h", 1.0, 2.0)], "g string, x double, y double")
    fits = fit_linear(df, ["g"], "y", ["x"]).fits
    assert fits[("g",)].coefficients() is None and fits[("h",)].coefficients() is None


def test_linear_fit_two_features_matches_numpy(spark):
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(200, 2))
    y = 1.5 + x @ np.array([0.7, -2.0]) + rnd.normal(scale=0.3, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    fit = fit_linear(df, [], "y", ["a", "b"]).fits[()]
    design = np.column_stack([np.ones(200), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    cov = resid @ resid / (200 - 3) * np.linalg.inv(design.T @ design)
    assert np.allclose(fit.estimate, beta, atol=1e-10)
    assert np.allclose(fit.std_error, np.sqrt(np.diag(cov)), atol=1e-10)


def test_logistic_fit_closed_form(spark):
    rows = [("g", 0.0, y) for y in (0, 0, 0, 1)] + [("g", 1.0, y) for y in (0, 1, 1, 1)]
    df = spark.createDataFrame(rows, "g string, x double, label int")
    fit = fit_logistic(df, ["g"], "label", ["x"]).fits[("g",)]
    assert math.isclose(fit.estimate[0], -math.log(3), abs_tol=1e-10)
    assert math.isclose(fit.estimate[1], 2 * math.log(3), abs_tol=1e-10)
    assert (fit.n_negative, fit.n_positive) == (4, 4)


def test_logistic_fit_without_a_maximum(spark):
    separated = [("sep", float(x), int(x > 2)) for x in range(6)]
    one_class = [("one", float(x), 0) for x in range(4)]
    df = spark.createDataFrame(separated + one_class, "g string, x double, label int")
    fits = fit_logistic(df, ["g"], "label", ["x"]).fits
    assert fits[("sep",)].estimate is None
    assert fits[("one",)].estimate is None and fits[("one",)].n_negative == 4


def test_logistic_prediction_is_null_without_features(spark):
    rows = [("g", 0.0, y) for y in (0, 0, 0, 1)] + [("g", 1.0, y) for y in (0, 1, 1, 1)]
    models = fit_logistic(spark.createDataFrame(rows, "g string, x double, label int"), ["g"], "label", ["x"])
    score = spark.createDataFrame([(1, "g", None), (2, "g", float("nan")), (3, "g", 1.0), (4, "zz", 1.0)],
                                  "ID long, g string, x double")
    got = {r.ID: r.p for r in score.select("ID", models.probability().alias("p")).collect()}
    assert got[1] is None and got[2] is None and got[4] is None
    assert math.isclose(got[3], 0.75, abs_tol=1e-9)


def test_exact_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, s double")
    assert exact_auc(df, [], "s", "label").collect()[0].auc == 0.875


def test_payment_auc_from_one_read_equals_the_rows_own(spark):
    from farelens.plans.study_models import fit_payment, fit_payment_with_auc, payment_auc
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", None]), rnd.choice([1, 2, 3]), float(rnd.randint(0, 12))) for _ in range(300)]
    rows += [("one class", 1, 4.0), ("one class", 1, 9.0), ("a", None, 3.0), ("a", 2, float("nan"))]
    df = spark.createDataFrame(rows, "fleet string, payment_type int, total_amount double")
    models, auc = fit_payment_with_auc(df, ["fleet"])
    assert {k: f.estimate for k, f in models.fits.items()} == {k: f.estimate for k, f in fit_payment(df, ["fleet"]).fits.items()}
    got = {r.fleet: r for r in auc.collect()}
    assert got == {r.fleet: r for r in payment_auc(df, ["fleet"], models).collect()}
    assert "one class" not in got
    for fleet in ("a", None):
        sign = 1 if models.fits[(fleet,)].estimate[1] > 0 else -1
        card, cash = ([sign * x for f, t, x in rows if f == fleet and t == kind and x == x] for kind in (1, 2))
        wins = sum((p > n) + 0.5 * (p == n) for p in cash for n in card)
        assert (got[fleet].n_neg, got[fleet].n_pos) == (len(card), len(cash))
        assert math.isclose(got[fleet].auc, wins / (len(card) * len(cash)), rel_tol=1e-12)


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_exact_auc_matches_brute_force(spark, buckets):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b"]), rnd.randint(0, 1), float(rnd.randint(0, 30))) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, label int, s double")
    got = {r.g: r.auc for r in exact_auc(df, ["g"], "s", "label", buckets=buckets).collect()}
    for g in ("a", "b"):
        pos = [s for k, y, s in rows if k == g and y == 1]
        neg = [s for k, y, s in rows if k == g and y == 0]
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert math.isclose(got[g], wins / (len(pos) * len(neg)), rel_tol=1e-12)


def test_class_metrics(spark):
    pairs = [(1, 1), (1, 1), (1, 2), (2, 2), (2, 1), (3, 1)]
    df = spark.createDataFrame(pairs, "t int, p int")
    row = class_metrics(confusion_table(df, [], "t", "p"), []).collect()[0]
    assert math.isclose(row.weighted_f1, 0.452381, abs_tol=1e-6)
    assert math.isclose(row.accuracy, 0.5) and math.isclose(row.weighted_recall, 0.5)
    assert math.isclose(row.weighted_precision, 0.416667, abs_tol=1e-6)


def test_t_distribution_p_values():
    assert math.isclose(t_two_sided_p(2.0, 10), 0.07338803477074011, rel_tol=1e-9)
    assert math.isclose(t_two_sided_p(1.0, 1), 0.5, rel_tol=1e-12)
    # The normal tail and the first term of its expansion in the degrees of freedom.
    density = math.exp(-4.5) / math.sqrt(2 * math.pi)
    assert math.isclose(t_two_sided_p(3.0, 2e7), math.erfc(3 / math.sqrt(2)) + 2 * density * 30 / (4 * 2e7), rel_tol=1e-8)
    assert math.isclose(t_two_sided_p(3.0, 9e6), t_two_sided_p(3.0, 2e7), rel_tol=1e-5)
    assert t_two_sided_p(0.0, 5) == 1.0


def test_describe_columns_and_table(spark):
    df = spark.createDataFrame([(2020, 1, 2.0, "a"), (2020, None, float("nan"), "b"), (2021, 3, None, None)],
                               "vintage int, n int, x double, s string")
    got = {(r.vintage, r.column_name): r for r in describe_columns(df, ["vintage"], ["n", "x"]).collect()}
    assert got[(2020, "n")].n == 1 and got[(2020, "n")].stddev is None
    assert got[(2020, "x")].mean == 2.0
    assert got[(2021, "x")].n == 0 and got[(2021, "x")].mean is None
    table = {r.column_name: r for r in describe_table(df).collect()}
    assert table["s"].n == 2 and table["s"].min_text == "a" and table["s"].max_text == "b"
    assert table["n"].max == 3.0


def test_payment_label_maps_two_to_one(spark):
    from farelens.plans.study_models import payment_label
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "payment_type int")
    assert sorted((r.payment_type, r.label) for r in payment_label(df).collect()) == [(1, 0), (2, 1)]


def test_prediction_keeps_id_with_null_feature(spark):
    from farelens.plans.tips import score_tips
    train = spark.createDataFrame([(2018, float(x), float(x % 3), 1.0 + 0.5 * x + 0.1 * (x % 3)) for x in range(10)],
                                  "vintage int, trip_distance double, passenger_count double, tip_amount double")
    models = fit_linear(train, ["vintage"], "tip_amount", ["trip_distance", "passenger_count"])
    scoring = spark.createDataFrame([(1, 2018, None, 1), (2, 2018, 2.0, 1), (3, 2009, 2.0, 1)],
                                    "ID long, vintage int, trip_distance double, passenger_count int")
    got = {r.ID: r.tip_amount for r in score_tips(scoring, models).collect()}
    assert got[1] is None and got[3] is None
    assert math.isclose(got[2], 1.0 + 0.5 * 2 + 0.1, abs_tol=1e-9)


def test_random_split_without_key_is_pinned(spark):
    from farelens.operators.sampling import random_split
    df = spark.range(2000).selectExpr("id * 2 AS x").repartition(7)
    sides = random_split(df, {"a": 0.3, "b": 0.7}, seed=5)
    a = sorted(r.x for r in sides["a"].collect())
    assert a == sorted(r.x for r in sides["a"].collect())
    assert len(a) + sides["b"].count() == 2000
    assert not set(a) & {r.x for r in sides["b"].collect()}


def test_command_line_lists_and_runs(spark, data_dir, tmp_path, capsys):
    from farelens.__main__ import main
    from farelens.jobs import JOBS
    assert main(["--list"]) == 0
    assert "for_hire_mix" in capsys.readouterr().out.split()
    out = str(tmp_path / "mix")
    assert main(["for_hire_mix", f"{data_dir}/sf0.001", "--save", out, "--show", "0"]) == 0
    assert spark.read.parquet(out).count() > 0


def test_logistic_wald_errors_closed_form(spark):
    rows = [("g", 0.0, y) for y in (0, 0, 0, 1)] + [("g", 1.0, y) for y in (0, 1, 1, 1)]
    models = fit_logistic(spark.createDataFrame(rows, "g string, x double, label int"), ["g"], "label", ["x"])
    se, z, p = models.fits[("g",)].wald()
    # log-odds standard errors of a 2x2 table: sqrt of the summed reciprocal cell counts
    assert math.isclose(se[0], math.sqrt(1 / 1 + 1 / 3), rel_tol=1e-6)
    assert math.isclose(se[1], math.sqrt(1 / 1 + 1 / 3 + 1 / 3 + 1 / 1), rel_tol=1e-6)
    assert math.isclose(p[1], math.erfc(abs(2 * math.log(3) / se[1]) / math.sqrt(2)), rel_tol=1e-9)
    table = models.coefficients(spark, {"g": "string"}, with_errors=True)
    assert table.columns == ["g", "term", "estimate", "std_error", "z_value", "p_value", "n"]
    assert models.coefficients(spark, {"g": "string"}).columns == ["g", "term", "estimate", "n"]


def test_distinct_rows_gives_larger_tables_more_tasks(spark, tmp_path):
    rows = [(i % 40, None if i % 3 else "a", [0.0, -0.0, float("nan"), None][i % 4]) for i in range(400)]
    table = spark.createDataFrame(rows, "id int, name string, amount double")
    tasks = []
    for files in (4, 40):
        table.repartition(files).write.parquet(f"{tmp_path}/{files}")
        stored = spark.read.parquet(f"{tmp_path}/{files}")
        found = distinct_rows(stored)
        assert sorted(map(str, found.collect())) == sorted(map(str, stored.distinct().collect()))
        tasks.append(found.rdd.getNumPartitions() / stored.rdd.getNumPartitions())
    assert tasks == [TASKS_PER_SPLIT] * 2
