"""Report, procedure, billing and analytics query plans."""
