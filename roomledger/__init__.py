"""roomledger: short-term rental analytics on Spark.

Cleans raw host, listing and review exports, builds a star schema with
incrementally loaded facts, and provides DataFrame operators for data-quality
checks, profiling, reconciliation, reshaping and calendar enrichment.
"""

__version__ = "0.1.0"
