"""Credit-campaign analytics on Spark: export ingestion, audience targeting, response tracking, loan attribution."""

__version__ = "0.1.0"
