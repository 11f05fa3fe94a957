"""eventide: event-stream analytics as composable Spark DataFrame operators.

Every operator is a plain function from DataFrame(s) to DataFrame, so it composes
with ``df.transform`` and runs on batch tables and, where the semantics allow,
on Structured Streaming inputs.  Time is carried as epoch milliseconds in a
``BIGINT`` column; windows are half-open ``[start, end)`` and aligned to the
epoch.  Order-sensitive operators take an explicit arrival-order column
(``seq``) because DataFrames have no row order.

Sub-packages:

* ``sources``   -- readers for tables, text files, broker topics, generators
* ``functions`` -- column expressions (tokenising, strict parsing, JSON)
* ``operators`` -- windows, joins, lateness, keyed state, routing, collections
* ``sinks``     -- file, broker, JDBC and guarded writers
* ``streaming`` -- stateful processors and streaming job runners
* ``plans``     -- the named queries, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
