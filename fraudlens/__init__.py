"""fraudlens: payment fraud scoring and risk analytics on Spark.

The package turns payment transaction events into per-user rolling features,
rule-based fraud scores, audit tables, dashboard summaries and training sets.
Batch jobs and Structured Streaming jobs share the same Column expressions,
so a backfill and the live job score a transaction the same way.

Layout:
    sources/     reading archives, topic records and writing sinks
    functions/   Column expressions (USD conversion, rules, bands, JSON)
    operators/   DataFrame -> DataFrame building blocks
    plans/       whole jobs taking (spark, tables_dir)
    streaming/   Structured Streaming jobs
"""

__version__ = "0.1.0"
