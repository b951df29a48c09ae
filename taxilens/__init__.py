"""taxilens: taxi-trip analytics on Spark DataFrames.

Loads yellow and green taxi trips, the taxi-zone lookup and a daily weather
series, and computes fleet metrics, hourly and weekday patterns, fare, tip
and payment breakdowns, busy locations, passenger outliers, zone and weather
enrichment, approximate summaries, streaming running totals and a batch
report job that writes every report as Parquet.
"""

__version__ = "0.1.0"
