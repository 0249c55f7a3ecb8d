"""Reading, loading and writing the business tables."""
