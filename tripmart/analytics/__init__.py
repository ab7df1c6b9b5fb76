"""Analytics on the trip facts: time series, zone-to-zone flows and a denormalized export."""
