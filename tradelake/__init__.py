"""tradelake: brokerage-note analytics on Apache Spark.

Reads trade confirmations (brokerage notes) in bulk, extracts typed trades
from their text with distributed DataFrame operations, spreads each note's
fees over its trades in proportion to their value, and loads a Parquet star
schema with repeatable incremental loads, masked source names, reporting
views and data-quality checks.

Layout:

* ``functions``  - Column expressions (amounts, dates, names, keys).
* ``sources``    - table readers, schemas and the lake storage helpers.
* ``operators``  - DataFrame -> DataFrame transforms (parsing, allocation,
  gold models, audits, reports).
* ``plans``      - runnable jobs that read input tables from a folder,
  write their outputs and return a DataFrame.
* ``streaming``  - Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
