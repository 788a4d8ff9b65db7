"""typedocs: turn folders of unstructured documents into typed tables with Spark.

The library reads whole text files and JSON records, in batch or as a stream,
extracts typed fields with rule sets made of built-in Spark expressions, merges
both inputs under one schema and appends the records to checkpointed Parquet.
Job bulletins are the bundled rule set (:mod:`typedocs.functions.bulletin`).

Subpackages:

* ``functions`` - Column -> Column building blocks (decoding, flattening,
  stripping) and the rule kinds a rule set is made of.
* ``sources`` - readers for watched folders and for landing logs, schemas and
  JSON record parsing.
* ``operators`` - DataFrame -> DataFrame jobs: extraction, conforming, audits
  and analytics over the bulletin table.
* ``streaming`` - file-stream admission, sinks, triggers, event-time windows
  and stream de-duplication.
* ``plans`` - end-to-end jobs that wire sources, operators and sinks together.
"""

__version__ = "0.1.0"
