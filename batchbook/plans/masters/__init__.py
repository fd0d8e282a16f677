"""Maintenance of the master data that the imports depend on."""
