"""tallyline: batch and streaming analyses of text line logs on Apache Spark.

The library reads raw text lines (page titles, link-graph adjacency lines, Q&A
post lines and a building visitor log), turns them into typed tables, and runs
word counts, top-N reports, link-graph statistics, PageRank, per-tag answer
statistics and visitor punctuality / span analyses on them.

Layout:

* ``tallyline.functions`` - column expressions (tokenising, lenient time
  parsing, hashing) that stay inside Spark's code generation.
* ``tallyline.sources``   - table and text readers, line ingest, report writers.
* ``tallyline.operators`` - reusable DataFrame operators (top-N, competition
  rank, integer statistics, sampling, heavy hitters, prefix maximum, ...).
* ``tallyline.plans``     - the analyses, each a ``DataFrame -> DataFrame``
  composition of the operators.
* ``tallyline.streaming`` - the same analyses kept current over a stream of
  lines, with saved state and restartable sinks.
* ``tallyline.jobs``      - ready-to-run jobs ``job(spark, data_dir)`` that read
  the line tables of a data folder and return the result DataFrame.
"""

__version__ = "0.1.0"
