"""Data quality checks for landing files, Bronze events and Silver events."""
