"""proficio: cognitive diagnosis of learner answer logs on Apache Spark.

The library turns raw answer logs into clean response and item-concept
tables, builds per-learner cross-validation splits, fits item response theory
and neural cognitive-diagnosis models as distributed Spark jobs, and reports
prediction quality per learner, fold and experiment.  Every operator takes
and returns DataFrames.
"""

# stored tables are reused only by the version that wrote them
__version__ = "0.4.0"
