"""pricelens: retail price analytics as composable Spark DataFrame operators.

The package turns supermarket price feeds into a deduplicated observation
history and derives per-category weekly medians, baselines, growth, trends,
week-over-week and year-over-year movers and robust anomaly scores, in batch,
incrementally, or with Structured Streaming.

Layout:
    functions/  column expressions (dates, ISO weeks, rounding, leaf category)
    sources/    readers and writers for feeds, snapshots, history, documents
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs that read tables by path and compose operators
    streaming/  Structured Streaming versions of the ingest and refresh jobs
"""

__version__ = "0.1.0"
