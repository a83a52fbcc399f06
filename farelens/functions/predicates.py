"""Row predicates shared by the cleaning steps and the studies."""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _present_sql(name: str) -> str:
    return f"({_q(name)} IS NOT NULL AND NOT isnan(CAST({_q(name)} AS DOUBLE)))"


def present(name: str) -> Column:
    """True when the value is neither null nor NaN (ints are never NaN)."""
    return F.expr(_present_sql(name))


def all_present(names: list[str]) -> Column:
    """True when every named column is neither null nor NaN.

    Built as one SQL expression: one call to the JVM however many columns.
    """
    return F.expr(" AND ".join(_present_sql(n) for n in names))


def valid_value(name: str) -> Column:
    """The value when it is neither null nor NaN, else null; for aggregates."""
    return F.expr(f"CASE WHEN {_present_sql(name)} THEN {_q(name)} END")


def _between_sql(name: str, low: float, high: float) -> str:
    """Strict bounds as SQL; written as text and cast, so that infinite ones hold too."""
    return f"({_q(name)} > double('{float(low)!r}') AND {_q(name)} < double('{float(high)!r}'))"


def open_range(name: str, low: float, high: float) -> Column:
    """``low < value < high``; both bounds strict, unlike ``between``."""
    return F.expr(_between_sql(name, low, high))


@dataclass(frozen=True)
class OutlierPreset:
    """A pair of open ranges on two columns, joined by AND."""

    name: str
    bounds: tuple[tuple[str, float, float], ...]

    def predicate(self) -> Column:
        return F.expr(" AND ".join(_between_sql(c, lo, hi) for c, lo, hi in self.bounds))


# The study's outlier presets; every bound is strict.
SCATTER = OutlierPreset("scatter", (("passenger_count", 0, 10), ("trip_distance", 0, 100)))
DISTANCE_MODEL = OutlierPreset("distance_model",
                               (("passenger_count", 0, 100), ("trip_distance", 0, 100)))
TOTAL_MODEL = OutlierPreset("total_model", (("passenger_count", 0, 10), ("total_amount", 0, 500)))
PRESETS = [SCATTER, DISTANCE_MODEL, TOTAL_MODEL]


def payment_classes(name: str = "payment_type") -> Column:
    """Card (1) or cash (2) trips, the two classes of the payment model."""
    return F.col(name).isin(1, 2)
