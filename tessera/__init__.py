"""tessera: Spark jobs for social graphs, business reviews, ratings, news text and digit images.

Every operator takes and returns DataFrames and leaves physical planning to Catalyst and
adaptive query execution. Jobs in ``tessera.plans`` read the raw tables from a data folder,
run one operator chain, and write their side outputs (rejects, reports, models) to the
session's checkpoint folder.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
