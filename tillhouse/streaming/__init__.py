"""Structured Streaming versions of the syncs and models.

Each job processes all available data and then stops. When restarted with the same checkpoint, it resumes where it
left off. Spark may replay a micro-batch after a failure, so all writes are idempotent. No job uses a watermark,
because rows can arrive months late and must never be dropped as late data.
"""
