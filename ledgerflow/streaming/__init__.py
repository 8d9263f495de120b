"""Structured Streaming jobs: landing ingest, current transaction state, event sync, batch slots.

State lives in tables, not in a state store: every micro-batch reads the
last stored state, writes the next one under its batch number and is
idempotent, so a replayed micro-batch or a restart from the checkpoint
changes nothing. No watermark is used: late data is never dropped on event
time.
"""
