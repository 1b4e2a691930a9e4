"""feedworks: Spark-native analytics over keyed event feeds.

The library turns raw message-topic exports (an envelope of ``seq``,
``topic_partition``, ``ts``, ``key`` and a JSON ``value``) into typed tables,
routed outputs, running totals, tumbling-window counts, customer lookups and
word counts.  Every job is a DataFrame plan, so the same operators run as
batch replays over Parquet and as Structured Streaming queries.

Packages:

* ``feedworks.sources``   -- the envelope schema, feed readers (batch and
  stream) and message-topic connectors.
* ``feedworks.functions`` -- column expressions: JSON checks, typed fields,
  payload rewrites, masking, tokenising, byte encodings, time formatting.
* ``feedworks.operators`` -- DataFrame -> DataFrame building blocks: decoding,
  routing rules, keyed and running aggregates, windows, lookups, encoders.
* ``feedworks.plans``     -- whole batch jobs, each a function of
  ``(spark, data_dir)`` returning the job's result DataFrame.
* ``feedworks.streaming`` -- the live jobs: landing, upsert outputs,
  checkpointed totals, exact zero-grace windows, the customer table and
  order enrichment.

``python -m feedworks`` runs any batch job into a table or starts a live job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
