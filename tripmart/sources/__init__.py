"""Data ingestion: feed schemas, the landing area, JSON records and the zone lookup."""
