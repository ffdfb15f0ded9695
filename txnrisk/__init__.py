"""txnrisk: fraud analytics over labelled card-payment feeds, written as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions that parse the feed's text fields and derive bands and tiers.
- ``sources``: readers for the feed (Parquet or headered CSV) and its reference tables.
- ``operators``: DataFrame-in, DataFrame-out building blocks (cleaning, curation, profiles,
  ranking, data-quality checks, approximate sketches, graph and model jobs).
- ``plans``: whole jobs over a folder of tables, one function per report or table.
- ``streaming``: Structured Streaming versions of the ingest and the running profiles.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
