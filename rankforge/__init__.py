"""rankforge: exact rank statistics, value profiles and naive Bayes text classification on Spark.

Every operator takes and returns DataFrames and is planned by Catalyst. The main entry points:

- :func:`rankforge.operators.ranks.rank_statistics` - n-th smallest or largest value of every column
- :func:`rankforge.operators.ranks.keyed_rank_statistics` - n-th value per key of a long table
- :func:`rankforge.plans.selection.select_ranks` - the exact selection engine behind both
- :class:`rankforge.operators.naive_bayes.BernoulliNaiveBayes` - a Spark ML estimator
"""

__version__ = "0.1.0"
