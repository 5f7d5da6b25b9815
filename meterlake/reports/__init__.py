"""Reports on trips, prices and data quality, implemented as DataFrame transformations."""
