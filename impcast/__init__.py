"""impcast: ad-impression analytics and forecasting on Spark.

The package turns an impression log, static ad attributes, user profiles, an ad
edit log and a table of ad configurations into daily training samples, model
features, embeddings and impression forecasts. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.

Layout:

- ``sources``: declared schemas, lenient readers, staging and rejects tables.
- ``functions``: column expressions (parsing, calendar fields, stable hashing,
  exact and approximate quantiles).
- ``operators``: table-level building blocks (log roll-ups, settings replay,
  samples, history, top-k, target statistics, graphs, encodings, metrics, models).
- ``plans``: ready-made jobs that read the input folder and compose operators.
- ``streaming``: Structured Streaming versions of the log and settings jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
