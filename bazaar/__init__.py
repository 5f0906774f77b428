"""Marketplace analytics on Spark.

Layout:

* ``bazaar.sources``: declared schemas and rules, typed table reads, table
  creation, and where and how jobs write (run folders, partition overwrite).
* ``bazaar.functions``: column expressions (exact amounts, periods, clock).
* ``bazaar.operators``: reusable DataFrame operators (filters, measures,
  rankings, ids, quality rules, the category tree, stock allocation).
* ``bazaar.plans``: the jobs, each as DataFrame functions plus a
  ``run_*(spark, root)`` runner over a folder of tables.
* ``bazaar.streaming``: Structured Streaming forms of the incremental jobs.
"""
