"""revcast: Spark-native pipeline for revised time series such as daily weather forecasts.

Forecast documents are landed as JSON (ingest), loaded incrementally into a
bronze table, flattened and de-revised into silver hourly and daily tables,
and summarised into gold daily and weekly tables with trends, flags and
reports.  Every step is a DataFrame-to-DataFrame operator; the ``plans``
package wires them into jobs that read and write Parquet tables.
"""

__version__ = "0.1.0"
