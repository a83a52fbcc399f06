"""Helpers for per-group models: group keys as rows and per-group SQL expressions."""

from __future__ import annotations


def key_of(row, group_cols: list[str]) -> tuple:
    """A group's key values as a tuple, from a row holding the group columns."""
    return tuple(row[c] for c in group_cols)


def sql_quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value) -> str:
    """A SQL literal for a group key value or a coefficient (doubles exact)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, float):
        return f"{value!r}D" if value == value and abs(value) != float("inf") else f"CAST('{value}' AS DOUBLE)"
    if isinstance(value, int):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def linear_sql(coefficients: list[float], features: list[str]) -> str:
    """``b0 + b1 * x1 + ...`` as SQL over double-cast feature columns."""
    terms = [sql_literal(float(coefficients[0]))]
    terms += [f"{sql_literal(float(b))} * CAST({sql_quote(f)} AS DOUBLE)" for b, f in zip(coefficients[1:], features)]
    return "(" + " + ".join(terms) + ")"


def per_group_sql(group_cols: list[str], values: dict[tuple, str]) -> str:
    """SQL evaluating ``values[key]`` on rows of group ``key``, null elsewhere.

    Groups are few, so this is a short CASE chain; a null key value matches
    null. Written as one SQL string: a single call to the JVM.
    """
    if not group_cols:
        return values.get((), "NULL")
    whens = []
    for key, value in values.items():
        cond = " AND ".join(f"{sql_quote(c)} <=> {sql_literal(v)}" for c, v in zip(group_cols, key))
        whens.append(f"WHEN {cond} THEN {value}")
    return f"CASE {' '.join(whens)} END" if whens else "NULL"
