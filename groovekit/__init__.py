"""groovekit: album-rating data jobs on Spark.

The library turns scraped chart lines, landed catalogue responses (album search,
album tracks, audio features) and lyrics responses into clean tables, training
sets and rating-class models.  Every job is a chain of DataFrame operators, so
Catalyst plans it whole and the work is partitioned by Spark.

Layout:

* ``sources``   - scans of landed tables, payload validation and unnesting, sinks.
* ``functions`` - column expressions: linkage keys, dates, audio rules, classes.
* ``operators`` - DataFrame -> DataFrame building blocks (dedup, ranking, genres,
  linkage, sequences, profiling, models).
* ``plans``     - the end-to-end stages and the jobs that run them from a folder
  of landed tables.
* ``streaming`` - the same stages kept current over arriving responses.
"""

__version__ = "0.1.0"
