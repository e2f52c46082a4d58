"""Structured Streaming jobs that build live tables and alerts from the help desk's two feeds.

Rows can arrive days late and more than once, and none may be dropped, so no job relies on a watermark.
Jobs store their state in date-partitioned warehouse tables instead. Micro-batch processing is idempotent,
so a job interrupted at any point resumes from its checkpoint with the same result.

Each job processes the files available in its feed and returns; run it again to ingest new ones.
"""
