"""hublake: load and analyse parcel-network shipment data on Apache Spark.

The package turns daily shipment landing files into a star schema and
reports on it:

* ``sources``    read landing lines, landing file manifests, master CSVs and
                 warehouse tables.
* ``functions``  column expressions (text tokens, money, dates, ordering).
* ``operators``  DataFrame-to-DataFrame steps: file gating, data-quality
                 rules, enrichment, dimensions, audits and reports.
* ``plans``      composed jobs that write: the idempotent load and its
                 warehouse layout.
* ``streaming``  the same load driven by Structured Streaming.
* ``jobs``       one function per named job, each taking
                 ``(spark, folder)`` where ``folder`` holds the input tables.
"""

__version__ = "0.1.0"
