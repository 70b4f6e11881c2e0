"""pitchcast: season-to-date football statistics to end-of-season projections, on Spark.

The package turns stored stat pages, exported feed files and broker topics into
typed club and player snapshots, joins them within an ingest-time interval, fits
linear projection models with MLlib, and ranks players in median-based
leaderboards. Every stage is a DataFrame (or Structured Streaming) plan.

Subpackages:

- ``functions``: column-level helpers (coercion, timestamps, rates, JSON records).
- ``sources``: readers and writers (HTML tables, CSV/NDJSON files, topics, index).
- ``operators``: DataFrame-to-DataFrame building blocks (decoding, interval join,
  exact medians, leaderboards, models, snapshots, audits).
- ``plans``: the named jobs, each a function of ``(spark, folder)``.
- ``streaming``: the streaming jobs (feature join, serving, ingest, counts).
"""

__version__ = "0.1.0"
