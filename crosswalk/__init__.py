"""Identifier crosswalks and master records on Spark.

The library keeps ISSN -> linking-ISSN (ISSN-L) maps current from several
providers, groups identifiers under their canonical key, and resolves each
journal's title and publisher from ranked JSON sources.  Every operator is a
plain function from DataFrames (or Columns) to DataFrames (or Columns), so jobs
are composed declaratively and Catalyst plans the whole refresh.

Packages:

* ``crosswalk.sources``   - readers and writers: Parquet tables, delimited
  files, paged JSON, JDBC, versioned snapshots with an atomic commit log.
* ``crosswalk.functions`` - Column expressions: JSON extraction, text cleaning,
  ISSN well-formedness.
* ``crosswalk.operators`` - keyed merges, grouping, data checks and graph
  operators (connected components, pointer chasing).
* ``crosswalk.plans``     - the catalog jobs and their audit reports.
* ``crosswalk.streaming`` - incremental versions of the jobs on Structured
  Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
