"""cardflow: card-transaction and loan-application analytics on Apache Spark.

The package cleans raw customer, branch, transaction and loan records into typed
tables, answers account and billing requests, builds report datasets, validates
and applies customer edits in bulk, and keeps streaming views current. Every
operation takes and returns lazy Spark DataFrames so the work runs on the cluster.
"""

__version__ = "0.1.0"
