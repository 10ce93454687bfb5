"""eventlens: event-stream analytics on Spark DataFrames and Structured Streaming.

The package is a set of plain functions over DataFrames:

* ``eventlens.sources``   - declared schemas, feed readers, line parsers with quarantine, sinks
* ``eventlens.functions`` - Column expressions (event time, text normalisation, token counts)
* ``eventlens.operators`` - windows, panes, top-N, joins, running frames and keyed rules
* ``eventlens.plans``     - the named business jobs, each a function of (spark, data_dir)
* ``eventlens.streaming`` - the same jobs as restartable Structured Streaming queries
"""

__all__ = ["session"]
