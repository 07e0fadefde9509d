"""Streaming and incremental versions of the ledger jobs."""
