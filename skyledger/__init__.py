"""Validated, reconciled airline punctuality analytics on Apache Spark."""
