"""Movie-catalog analytics on Spark.

The package turns raw responses of a paginated movie-catalog JSON service into catalog
tables, per-genre listing files, enriched movie rows, dashboard metrics and per-genre rating
classifiers. Every job is a DataFrame plan; see ``reelhouse.jobs`` for the entry points that
read the raw tables from a folder and return result DataFrames.
"""

__all__ = ["jobs", "session"]
