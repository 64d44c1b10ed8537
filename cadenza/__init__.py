"""cadenza: Spark jobs that turn a music teaching practice's raw records into
clean tables, invoice reports, training windows and model scores.

Subpackages:

- ``sources``: declared schemas, table readers, CSV/JSON round trips and the
  keyed, partitioned stores that jobs append to.
- ``functions``: ``Column -> Column`` helpers (calendar, text, pitch names,
  seeded uniform draws).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (validation,
  encoders, windows, statistics, tensors, models).
- ``plans``: the end-to-end jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: the incremental variants of intake and invoice totals.
"""

__version__ = "0.1.0"
