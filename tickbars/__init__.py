"""tickbars: market price ticks to candlestick bars on Apache Spark.

The package turns raw JSON tick messages into typed ticks, builds
open/high/low/close/volume/amount bars per instrument at several interval
lengths, rolls five-minute bars up to longer ones, applies the live
watermark rule to recorded feeds, and delivers bars to tables and message
sinks.  Every function takes and returns Spark DataFrames, so the same code
serves recorded history (batch) and live feeds (Structured Streaming).

Sub-packages:

* ``sources``   -- readers for the tick feed, instrument catalog and bar store
* ``functions`` -- column expressions: JSON fields, times, keys, sessions
* ``operators`` -- DataFrame -> DataFrame transformations (decode, bars, ...)
* ``plans``     -- whole jobs and the named queries built from operators
* ``streaming`` -- Structured Streaming versions of the live job
"""

UTC8_OFFSET_MINUTES = 8 * 60
