"""Lightweight statistical models, each fitted with one or two aggregations over all trips."""
