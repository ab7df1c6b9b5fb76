"""Data quality: audits of dropped rows, anomalies that pass validation, and raw file profiles."""
