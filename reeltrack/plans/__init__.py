"""The catalogue's tables and reports, composed from the generic operators."""
