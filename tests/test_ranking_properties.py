"""Generated inputs: distributed ranks agree with brute force for any bucket count.

All inputs are made up by the generator.
"""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farelens.operators.ranking import exact_auc, exact_quantiles

rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 1),
                          st.integers(-5, 12).map(lambda v: v / 4)), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, buckets=st.integers(1, 9))
def test_quantiles_and_auc_match_brute_force(spark, data, buckets):
    df = spark.createDataFrame(data, "g string, label int, v double")
    probs = {"q1": 0.25, "median": 0.5, "p90": 0.9}
    got = {r.g: r for r in exact_quantiles(df.select("g", "v"), ["g"], "v", probs, buckets=buckets).collect()}
    aucs = {r.g: r for r in exact_auc(df, ["g"], "v", "label", buckets=buckets).collect()}
    for g in {k for k, _, _ in data}:
        vals = np.array([v for k, _, v in data if k == g])
        for name, p in probs.items():
            assert math.isclose(got[g][name], float(np.quantile(vals, p)), abs_tol=1e-12)
        pos = [v for k, y, v in data if k == g and y == 1]
        neg = [v for k, y, v in data if k == g and y == 0]
        if pos and neg:
            wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
            assert math.isclose(aucs[g].auc, wins / (len(pos) * len(neg)), rel_tol=1e-12)
        else:
            assert aucs[g].auc is None
