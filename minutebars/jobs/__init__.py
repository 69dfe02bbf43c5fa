"""Multi-step jobs that read stored data and write results."""
