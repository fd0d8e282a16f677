"""Bulk import of accounting journals and weekly order sheets on Apache Spark."""
