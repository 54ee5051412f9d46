"""flowmart: a Spark-native warehouse for telecom subscriber traffic.

Session fragments reported by network switches (log files, topic messages or
staged rows) are validated, normalized, deduplicated and rolled up into
mergeable per-session states, then enriched with subscriber, client and tariff
attributes in a session mart.  Every step is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, joins, aggregates and writers, so
the same code runs in batch jobs and inside Structured Streaming micro-batches.

Subpackages:

* ``functions`` - column expressions (time parsing, day keys, phone arrays, JSON)
* ``sources``   - readers for the given tables, log files, dimension files, messages
* ``operators`` - normalization, deduplication, session states, lookups, enrichment, reports
* ``plans``     - end-to-end jobs: the session mart, warehouse layers, log replay
* ``streaming`` - micro-batch jobs that keep the layers up to date incrementally
"""

__version__ = "0.1.0"
