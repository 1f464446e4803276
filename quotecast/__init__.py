"""quotecast: score one-minute price bars for many symbols with Spark.

The package turns raw quote API payloads into topic records, parses topic
records into typed bars, estimates each bar's close with a linear model (or a
scorer the user supplies), writes scored bars through checkpointed sinks and
builds the analysis tables that compare predicted with actual prices.

Every operator is a ``DataFrame -> DataFrame`` function that works the same on
batch and streaming DataFrames where the semantics allow it.

Sub-packages:

* ``functions``  column expressions (decoding, JSON fields, casts, bar time, model)
* ``operators``  DataFrame operators (parsing, scoring, quality, versions, reports)
* ``sources``    tables, topic transport, payload fetching, CSV sink and scan
* ``streaming``  streaming scorers, sinks and stateful monitors
* ``plans``      whole jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
