"""shelfcast: demand-forecasting data work on Spark.

Profiling, cleaning, repeatable splitting, feature fitting, linear and forest
models, regularised cross-validation, evaluation, batch and streaming scoring
of retail inventory tables, all expressed as DataFrame and MLlib operators.
"""

__version__ = "0.1.0"
