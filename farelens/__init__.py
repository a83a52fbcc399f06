"""farelens: taxi-trip analytics on Spark DataFrames.

Load yearly trip files whose layouts drift, clean and profile them, fit linear
and logistic models per fleet or per vintage, evaluate them and export
predictions keyed by trip ID. All heavy work runs as Spark jobs; the driver
only ever sees model coefficients and other per-group summaries.
"""

__version__ = "0.4.0"
