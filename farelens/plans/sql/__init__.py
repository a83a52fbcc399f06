"""DuckDB SQL that states what some jobs return, over views named like the tables.

Each ``<job>.sql`` file beside this module is a self-contained query; the
tests run it and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    # A stream that has read all its files holds the batch job's rows.
    out["yellow_tip_predictions_stream"] = out["yellow_tip_predictions"]
    return dict(sorted(out.items()))
