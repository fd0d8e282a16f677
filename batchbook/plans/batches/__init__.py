"""Dispatch of submitted jobs to their importer, and reports on their attempts."""
