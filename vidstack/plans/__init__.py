"""Jobs: each reads the tables of one folder and returns (or writes) a result.

A job takes ``(spark, root)``, where ``root`` holds the landing and warehouse
tables as ``<name>.parquet``; parameters have the defaults of the scheduled run.
"""
