"""Batch jobs, grouped by subject area.

Each module contains DataFrame transformations and `@job` entry points that run them on the tables
in a data folder. Jobs that write results take an optional `output` folder, which defaults to a
temporary folder in shared storage.
"""
