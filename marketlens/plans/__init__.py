"""Jobs that read the marketplace tables from a folder and run one analysis.

Each job takes a Spark session and the folder holding the ``<table>.parquet``
exports and returns a lazy DataFrame; nothing is collected.
"""
