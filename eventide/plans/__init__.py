"""Named queries over stored event feeds.

Each query is a function ``(spark, data_dir, **params) -> DataFrame`` that
reads ``<data_dir>/<table>.parquet``.  Where SQL can state the result, a
``*_SQL`` constant beside the function does, and the tests compare the two.

* ``click_windows`` -- windowed click metrics, sessions, processing-time windows
* ``click_order``   -- lateness, timers, running click state, control tagging
* ``sensors``       -- jump alerts, count windows, running levels, summaries
* ``orders``        -- interval and window joins, match rates, offsets
* ``text``          -- tokenising and word counts
* ``broker``        -- broker record dedupe, parsing, the two click pipelines
* ``store``         -- key-value store questions over the command log
* ``routing``       -- filters, routes, partitioning, replication, merging
* ``exports``       -- JSON, broker, file and database outputs, the quality gate
* ``custom``        -- user-function hooks: folds, window functions, keyed state
"""
