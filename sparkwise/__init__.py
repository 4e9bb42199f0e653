"""sparkwise: ratings, text and point-cloud analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``functions``  - column expressions (field parsing, tokenizers, hash uniforms,
  vector arithmetic) that stay inside Spark's JVM and whole-stage codegen.
* ``sources``    - loaders that turn raw line tables and CSV files into typed
  DataFrames, with malformed input quarantined instead of dropped.
* ``operators``  - DataFrame-to-DataFrame building blocks (rating normalisation,
  word counts, per-cluster sampling, silhouettes, k-means, sketches).
* ``plans``      - end-to-end jobs that read named tables from a data folder and
  return the result DataFrame; these are what a scheduler or a user runs.
* ``streaming``  - Structured Streaming versions of the ingest and running
  aggregate jobs, restartable from their checkpoints.
"""

__version__ = "0.1.0"
