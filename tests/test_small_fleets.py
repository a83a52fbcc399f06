"""Study jobs on hand-made trips: a fleet with three trips to work out by hand, and one with none that counts."""

import math

import pytest

from farelens.functions.predicates import open_range
from farelens.operators.logistic import fit_logistic
from farelens.operators.tdist import t_two_sided_p
from farelens.plans import study

# (passenger_count, trip_distance, total_amount, payment_type)
YELLOW = [(1, 2.0, 10.0, 1), (2, 3.0, 20.0, 2), (3, 7.0, 15.0, 1), (2, 4.0, 12.0, 2)]


@pytest.fixture(scope="module")
def root(spark, sf001, tmp_path_factory):
    """Yellow trips as above; the only green trip lacks its passenger count."""
    folder = str(tmp_path_factory.mktemp("trips"))
    for table, trips in (("yellow_trips", YELLOW), ("green_trips", [(None, 1.0, 5.0, 1)])):
        kinds = dict(spark.read.parquet(f"{sf001}/{table}.parquet").dtypes)
        given = spark.createDataFrame([(*t, 1.0, 1.0) for t in trips], "passenger_count int, trip_distance double, total_amount double, payment_type int, fare_amount double, tip_amount double")
        given.selectExpr(*[c if c in given.columns else f"cast(null as {k}) as {c}" for c, k in kinds.items()]).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job, rows, counts", [
    (study.trip_correlations, 9, []),
    (study.outlier_preset_counts, 3, ["complete", "kept", "dropped"]),
    (study.trimmed_trip_summary, 2, ["n"]),
    (study.distance_on_passengers_fit, 2, ["n"]),
    (study.total_on_passengers_fit, 2, ["n"]),
    (study.payment_on_total_logit, 2, ["n"]),
    (study.payment_logit_standard_errors, 2, ["n"]),
    (study.payment_logit_summary, 1, ["n_type1", "n_type2"]),
    (study.payment_logit_auc, 1, ["n_type1", "n_type2"]),
    (study.payment_logit_class_metrics, 1, ["n"]),
    (study.study_linear_rmse, 2, ["n_fit", "n_eval"]),
], ids=lambda v: getattr(v, "__name__", None))
def test_fleet_without_usable_trips_keeps_its_rows(spark, root, job, rows, counts):
    found = job(spark, root).collect()
    green = [r.asDict() for r in found if r.fleet == "green"]
    assert len(green) == len([r for r in found if r.fleet == "yellow"]) == rows
    names = {"fleet", "preset", "column_name", "term", "model", "col_a", "col_b", "formula", "positive_class"}
    assert all(r[c] == 0 if c in counts else r[c] is None for r in green for c in set(r) - names)


def test_distance_fit_by_hand(spark, root):
    terms = {r.term: r for r in study.distance_on_passengers_fit(spark, root).where("fleet = 'yellow'").collect()}
    # Means 2 and 4; sums of squares 2 and 5 about the line with slope 5 / 2; residuals 0.5, -1, 0.5, 0.
    slope, residual = 2.5, (0.5**2 + 1 + 0.5**2) / 2
    error = math.sqrt(residual / 2)
    assert terms["passenger_count"].estimate == pytest.approx(slope)
    assert terms["intercept"].estimate == pytest.approx(4 - 2 * slope)
    assert terms["passenger_count"].std_error == pytest.approx(error)
    t = slope / error  # with two degrees of freedom the tail has a closed form
    assert terms["passenger_count"].p_value == pytest.approx(1 - t / math.sqrt(t * t + 2))


def test_t_tail_has_no_step_at_many_degrees_of_freedom():
    assert t_two_sided_p(20.0, 1.001e7) == pytest.approx(t_two_sided_p(20.0, 0.999e7), rel=1e-4)
    assert t_two_sided_p(2.0, 1e9) == pytest.approx(math.erfc(2 / math.sqrt(2)), rel=1e-6)


def test_logistic_fit_of_tiny_features(spark):
    rows = [(x * 1e-8, y) for x, y in [(0, 0), (0, 0), (0, 1), (1, 0), (1, 1), (1, 1)]]
    fit = fit_logistic(spark.createDataFrame(rows, "x double, y int"), [], "y", ["x"]).fits[()]
    assert fit.estimate == pytest.approx([-math.log(2), 2e8 * math.log(2)], rel=1e-5)


def test_logistic_errors_by_hand(spark):
    # With one two-valued feature the slope is a log odds ratio; its variance sums the inverse counts.
    rows = [(0.0, 0)] * 2 + [(0.0, 1)] + [(1.0, 0)] + [(1.0, 1)] * 4
    models = fit_logistic(spark.createDataFrame(rows, "x double, y int"), [], "y", ["x"])
    slope = models.coefficients(spark, {}, with_errors=True).where("term = 'x'").first()
    error = math.sqrt(1 / 2 + 1 + 1 + 1 / 4)
    assert slope.estimate == pytest.approx(math.log(8), rel=1e-6)
    assert slope.std_error == pytest.approx(error, rel=1e-5)
    assert slope.p_value == pytest.approx(math.erfc(math.log(8) / error / math.sqrt(2)), rel=1e-4)


def test_open_range_without_an_upper_bound(spark):
    assert spark.range(5).where(open_range("id", 1, math.inf)).count() == 3
