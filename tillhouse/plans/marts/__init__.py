"""Fact tables and reports for analysts."""
