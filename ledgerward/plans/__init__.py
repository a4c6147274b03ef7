"""Analyses and jobs, with one package per domain.

An analysis takes DataFrames and returns a DataFrame. A job, defined in a package's `jobs` module,
is its entry point: `job(spark, source, output=None, **parameters)` reads the input, writes under
the `output` directory if one is given, and returns the result.
"""
