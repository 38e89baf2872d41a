"""classlens: Spark jobs for the operations data of a tutoring business.

Sub-packages:

* ``sources``   – declared schemas and readers for the input tables.
* ``functions`` – column helpers (local time, text fields, JSON, numbers).
* ``operators`` – reusable DataFrame operators (latest version, as-of
  lookups, runs, distinct-count funnels, keyed current-state tables).
* ``plans``     – the reports and datasets built from them.
* ``streaming`` – incremental versions of the tables that must stay fresh.
* ``jobs``      – one entry point per report, taking (spark, base_path).
"""
