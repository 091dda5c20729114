"""cairn: tabular machine-learning jobs as Spark DataFrame operators.

The package reads delimited exports and Parquet tables, profiles and encodes
them, makes reproducible hash splits, trains and tunes linear models, trees and
naive Bayes, factorises rating matrices and ranks similar items.  Every job is a
function that takes DataFrames (or a SparkSession and a data folder) and returns
a DataFrame, so Catalyst plans and distributes the work.

Sub-packages:

* ``sources``   -- Parquet tables and delimited text readers with quarantine.
* ``functions`` -- column expressions (hash sampling, errors, vectors, labels).
* ``operators`` -- reusable DataFrame operators (profiling, features, ordering,
  descent, metrics, trees, factorisation, similarity).
* ``plans``     -- the end-to-end jobs for passengers, houses, films and
  question pairs.
* ``streaming`` -- Structured Streaming ingest and rolling aggregates.
"""

from cairn.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
