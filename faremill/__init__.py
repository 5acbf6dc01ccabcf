"""Taxi trip analytics on Apache Spark: from raw CSV exports to revenue forecasts."""
