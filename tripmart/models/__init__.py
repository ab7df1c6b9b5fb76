"""Data mart models as DataFrame transformations: staging, trips, dimensions, fact and reports."""
