"""tripmart: a Spark-native batch and streaming ELT library for taxi-trip data.

Raw trip records, a zone lookup and landed hourly-weather responses are loaded into
bronze tables, cleaned and enriched into a silver trip table, and summarised into
hourly and daily gold tables, with data-quality checks and the statistics behind a
demand dashboard. Every step is a DataFrame function built from Spark's own
expressions, so Catalyst and adaptive execution plan the work.
"""

__version__ = "0.1.0"
