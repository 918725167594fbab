"""Predefined jobs and reports for the track inspection feeds.

Each takes a SparkSession and a snapshot directory (see ``feedgate.sources.snapshot``) and returns a DataFrame.
The snapshot is read-only; jobs that write data use a fresh workspace.
"""
