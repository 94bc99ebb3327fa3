"""Data quality and consistency reports for incoming deliveries and stored tables."""
