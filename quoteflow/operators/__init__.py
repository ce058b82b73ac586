"""Reusable DataFrame operators: ranking, incremental admission, ordered scans, checks."""
