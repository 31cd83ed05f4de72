"""Sinks: topic folders with idempotent micro-batch writes, message formats, Kafka."""
