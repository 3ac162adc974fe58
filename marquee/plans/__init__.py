"""End-to-end analyses and jobs.

Each module holds DataFrame-level functions (taking and returning
DataFrames) and ``*_job`` functions that take ``(spark, tables_dir)``, read
the catalog tables from that folder and return the result DataFrame.
"""
