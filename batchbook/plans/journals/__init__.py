"""The journal import, and reports on pending journals."""
