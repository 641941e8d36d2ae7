"""Deadline tables, countdown boards and expiry streams on Apache Spark."""
