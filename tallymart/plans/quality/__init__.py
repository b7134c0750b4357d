"""Data quality reports on feed records that would violate the star schema constraints."""
