"""Integration with an external scoring service: requests, transport and responses."""
