"""quarry: batch and streaming analytics over retail orders, incident reports and text notes.

Every job is a plain function from DataFrames to a DataFrame built from Spark's own
operators, so Catalyst plans, prunes and pushes down the whole query. Readers live in
``quarry.sources``, column expressions in ``quarry.functions``, reusable relational
building blocks in ``quarry.operators``, the analyses in ``quarry.plans``, writers in
``quarry.sinks`` and incremental jobs in ``quarry.streaming``. ``quarry.reports`` runs each
analysis over a folder of Parquet tables and ``quarry.jobs`` holds command-line programs.
"""

__all__ = ["functions", "jobs", "operators", "plans", "reports", "schemas", "sinks", "sources", "streaming"]
