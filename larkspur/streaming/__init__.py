"""Loads that arrive one at a time: a durable ledger of applied batches, a resumable
per-load loader, and Structured Streaming jobs built on them."""
