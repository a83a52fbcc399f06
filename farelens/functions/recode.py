"""Readable labels for for-hire provider codes and the shared-ride flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# High-volume for-hire licence numbers and the providers they belong to.
PROVIDER_NAMES = {
    "HV0002": "Juno",
    "HV0003": "Uber",
    "HV0004": "Via",
    "HV0005": "Lyft",
}

SHARED_RIDE = "Shared Ride"
NON_SHARED_RIDE = "Non Shared Ride"


def provider_name(code: Column | str = "hvfhs_license_num") -> Column:
    """Recode a licence number to its provider by exact match.

    Case and spaces are significant; any other code passes through unchanged
    and null stays null.
    """
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for raw, name in PROVIDER_NAMES.items():
        expr = F.when(code == raw, name) if expr is None else expr.when(code == raw, name)
    return expr.otherwise(code)


def shared_ride_label(flag: Column | str = "SR_Flag", null_label: str | None = None) -> Column:
    """'Shared Ride' for flag 1, 'Non Shared Ride' for any other value.

    A missing flag stays null unless ``null_label`` names it.
    """
    flag = F.col(flag) if isinstance(flag, str) else flag
    expr = F.when(flag == 1, SHARED_RIDE).when(flag != 1, NON_SHARED_RIDE)
    if null_label is not None:
        expr = expr.otherwise(null_label)
    return expr
