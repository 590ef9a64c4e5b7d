"""Sinks: versioned tables published only after an audit."""
