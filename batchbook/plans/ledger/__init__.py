"""Balances, audits and migrations of the posted ledger."""
