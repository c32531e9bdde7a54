"""Whole jobs: each takes a SparkSession and a folder of source tables and returns a DataFrame.

Jobs that must leave tables behind (plans, exports, forecast batches) write them under a fresh
folder of the shared ``spark.checkpoint.dir`` and return the written table read back, which
also cuts the lineage of everything computed before.
"""
