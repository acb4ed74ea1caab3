"""End-to-end jobs: each reads the tables of a data folder and returns a DataFrame.

Every job function takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``; optional keyword arguments carry the job's
parameters.  Jobs that write files put them in a new run folder under the
session's shared folder and return what they wrote, read back.
"""
