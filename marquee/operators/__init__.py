"""Reusable DataFrame operators: filters, frequency tables, top-k, picks, merges."""
