"""cardrisk: consumer credit-card portfolio risk analytics on Apache Spark.

The package cleans account snapshots and statement feeds, derives repayment
features, reports default rates by cohort, resolves late and corrected
statements, applies account change feeds, and trains, evaluates and explains
default models. Every operator takes and returns lazy Spark DataFrames, so
Catalyst plans the work and the same code runs on a laptop or a cluster.

Layout:
    functions/  column expressions (rounding, clipping, code books)
    sources/    table loading, export-file parsing, sinks
    operators/  DataFrame -> DataFrame building blocks and reports
    plans/      end-to-end jobs that read a folder of tables
    streaming/  Structured Streaming versions of the feed jobs
"""

__all__ = ["session"]
