"""The order import, and reports on staged and stored orders."""
