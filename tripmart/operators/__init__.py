"""Generic, domain-independent DataFrame operators that Spark does not provide."""
