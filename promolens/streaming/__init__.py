"""Structured Streaming jobs: live event-day KPIs and ledger funding."""
