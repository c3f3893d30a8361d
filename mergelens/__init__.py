"""mergelens: pull-request acceptance analytics on Spark.

Turns raw tables of pull requests and their commits, reviews, comments, linked
issues, authors and repositories into one feature row per pull request, trains
a class-balanced random forest with Spark MLlib, and explains it with
distributed permutation importance and tree Shapley values.  Every operator is
a DataFrame-in, DataFrame-out function so the whole pipeline stays one lazy
Spark plan until a result is written.
"""

__version__ = "0.1.0"
