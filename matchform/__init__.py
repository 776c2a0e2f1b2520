"""matchform: box scores to matchup features, betting-market statistics and model search on Spark.

The library turns stored box-score pages, an archived player-line export, routing responses
and a betting-line export into player, team and matchup tables, then measures results against
the point spread and cross-validates classifiers. Every step is a DataFrame transform, so the
same code runs over one season on a laptop or many leagues and seasons on a cluster.
"""

__version__ = "0.1.0"
