"""netpulse: Spark jobs for mobile-network usage events.

Raw event messages (calls, text messages, data sessions and balance top-ups)
are decoded against a fixed schema, checked by declarative validation rules,
split into valid events and quarantined anomalies, aggregated into event-time
window metrics and rolled up into daily statistics that can be recomputed
safely. Every transform is a DataFrame -> DataFrame function, so the same code
runs in batch jobs and in Structured Streaming micro-batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
