"""tarpit: honeypot event analytics and anomaly scoring on Apache Spark.

The package profiles SSH/Telnet honeypot event logs, builds per-session and
per-IP behaviour features in batch and on streams, prepares training sets,
trains and applies k-nearest-neighbour and logistic-regression classifiers,
and reports on the quality, latency and agreement of stored scoring results.

Subpackages:

* ``functions`` - column expressions (labels, number parsing, rounding, grades).
* ``sources``   - readers and writers: tables, JSON feeds, CSV hand-off, sinks.
* ``operators`` - DataFrame-to-DataFrame building blocks (features, kNN, ...).
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the scoring and validation jobs.
"""

__version__ = "0.1.0"
