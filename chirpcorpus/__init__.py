"""Spark-native builder and analytics for social-media post corpora.

The package turns landed stream deliveries (raw JSON messages) and crawled
timeline archives into deduplicated corpus tables, and answers reports over
them, in batch or with Structured Streaming.

Layout:

* ``functions``  -- column expressions: message schema, time parsing, tokens, hosts.
* ``sources``    -- readers for landed tables and word lists, keyed sinks.
* ``operators``  -- DataFrame transformations: decoding, admission, corpus
  tables, content extraction, backfill, graph and approximate analytics.
* ``plans``      -- end-to-end jobs over a folder of input tables.
* ``streaming``  -- continuous versions of the ingest and its monitors.
"""

__version__ = "0.1.0"
