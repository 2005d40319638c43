"""Sinks: the keyed table store, partitioned layouts and retention."""
