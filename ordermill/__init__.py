"""ordermill: Spark jobs for restaurant loyalty and pizza delivery analytics.

Layers, from the bottom up:

* :mod:`ordermill.functions` - column expressions (text cleaning, parsing, calendar).
* :mod:`ordermill.sources`   - declared schemas, readers, published tables, loaders, merges.
* :mod:`ordermill.operators` - table-level preparation steps and ranking helpers.
* :mod:`ordermill.plans`     - the reports, as functions from DataFrames to a DataFrame.
* :mod:`ordermill.streaming` - Structured Streaming jobs keeping result tables current.
* :mod:`ordermill.jobs`      - one runnable job per report, taking (spark, data_dir).
"""

__version__ = "0.1.0"
