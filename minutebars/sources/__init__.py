"""I/O and catalog helpers for raw files, stored tables and delimited output."""
