"""netlens: multi-layer network and infrastructure telemetry analytics on Spark.

The package turns captured packets, host and VM metrics, latency probes,
sampled flows, controller responses and inventory into per-flow statistics
tagged by tenant, VM and application, joins them with the state of the
machines that carried them, classifies them, and answers health, topology,
top-talker and correlation questions.

Layout:

* ``sources``   -- declared schemas, table/config/message readers and sinks
* ``functions`` -- reusable column expressions (time buckets, rounding, bytes)
* ``operators`` -- DataFrame -> DataFrame operators, shared by batch and stream
* ``plans``     -- one job per query, ``job(spark, root, **params)``
* ``streaming`` -- Structured Streaming variants of the periodic jobs
"""

__version__ = "0.1.0"
