"""heatgrid: fleet analytics for home temperature sensors on Apache Spark.

The library turns raw sensor payloads, upload files, weather provider
responses and alert messages into telemetry history, device snapshots,
hourly rollups, trained models, forecasts, heat alerts and notification
records.  Every job is a DataFrame transformation, so the same code runs on
a laptop and on a large cluster.
"""

__all__ = ["session", "tables"]
