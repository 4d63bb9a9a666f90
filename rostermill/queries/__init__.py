"""Predefined queries over a folder containing the standard tables.

Each query takes a SparkSession and the folder path. Queries that write output use a new folder in the
shared scratch area and return the written data; call the jobs in ``plans`` to set the output path.
"""
