"""Data tests, audits, reconciliation and profiling."""
