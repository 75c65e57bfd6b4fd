"""feedlens: text, event-feed, access-log and rating analytics on Spark.

The library is organised by role:

* ``feedlens.sources``   -- reading raw tables with declared schemas, replaying
  stored feeds as streams, and the sinks that write snapshots and exports.
* ``feedlens.functions`` -- column expressions: text cleaning and tokenizing,
  wire-format decoders and encoders, user extension hooks.
* ``feedlens.operators`` -- DataFrame -> DataFrame operators: relational
  building blocks, vocabulary analyses and the collaborative-filtering model.
* ``feedlens.streaming`` -- Structured Streaming jobs: running and windowed
  counts, stream joins, user-defined state and continual model refits.
* ``feedlens.plans``     -- named, ready-to-run jobs over a folder of tables.
"""

__version__ = "0.1.0"
