"""Two-sided p-values of Student's t, for coefficient tables.

The regularized incomplete beta function is evaluated by its continued
fraction (modified Lentz method). Quantities that nearly cancel at many degrees
of freedom are computed as differences from the start.
"""

from __future__ import annotations

import math

_EPS = 1e-15
_TINY = 1e-300


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 200000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def _log_gamma_ratio(a: float, b: float) -> float:
    """log(Gamma(a + b) / Gamma(a)) without subtracting two large numbers."""
    shift = 0.0
    while a < 20.0:
        shift += math.log(a / (a + b))
        a += 1.0

    def rest(z: float) -> float:
        return 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)

    return shift + (a - 0.5) * math.log1p(b / a) + b * math.log(a + b) - b + rest(a + b) - rest(a)


def incomplete_beta(a: float, b: float, x: float, rest: float | None = None) -> float:
    """Regularized incomplete beta I_x(a, b); ``rest`` is 1 - x where that is known more exactly."""
    rest = 1.0 - x if rest is None else rest
    if x <= 0.0:
        return 0.0
    if rest <= 0.0:
        return 1.0
    log_x = math.log1p(-rest) if rest < 0.5 else math.log(x)
    log_rest = math.log(rest) if rest < 0.5 else math.log1p(-x)
    log_front = _log_gamma_ratio(a, b) - math.lgamma(b) + a * log_x + b * log_rest
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, rest) / b


def t_two_sided_p(t: float | None, dof: float) -> float | None:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    share = t * t / (dof + t * t)
    return incomplete_beta(dof / 2.0, 0.5, dof / (dof + t * t), share)
