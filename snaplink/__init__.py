"""snaplink: graph sampling and record linkage between two network snapshots, on Spark.

The library reads two exported snapshots of a directed network (a baseline and a
later current one), builds clean vertex and edge tables, samples reproducible
random walks with keyed draws, links visited hosts to similar baseline hosts by
stored value, and reports how many flagged hosts link back to flagged baseline
records.  A change feed keeps the current snapshot up to date, in batch or as a
stream.  Every operator is a DataFrame-to-DataFrame function built from Spark
SQL expressions, so Catalyst plans, prunes and parallelises the work.
"""

__version__ = "0.1.0"
