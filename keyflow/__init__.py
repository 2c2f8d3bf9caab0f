"""keyflow: keyed record-log analytics on Apache Spark.

The library reads exports of keyed record topics (key, value, topic, partition,
offset, timestamp, headers), cleans and re-keys them, keeps running and
retractable counts, decodes JSON payments and audits record headers.  Every job
is a plain DataFrame plan, in batch or Structured Streaming form.

Packages:

* ``keyflow.sources``   - reading record tables, commit logs and record streams; sinks.
* ``keyflow.functions`` - column expressions: UTF-8 repair, tokenising, vote fields,
  JSON decoding and encoding, header access, 8-byte count encoding.
* ``keyflow.operators`` - DataFrame operators: copy removal, latest-value tables,
  retraction deltas, ordered running aggregates, commit positions.
* ``keyflow.plans``     - the end-to-end batch jobs.
* ``keyflow.streaming`` - the streaming jobs with checkpointed state.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
