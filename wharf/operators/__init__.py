"""Relational operators: checks, upserts, history (type 2), sets and validation."""
