"""Structured Streaming jobs: quota meter, noisy-neighbour alerts, request
ingest, session-rights refresh and continuous edit application."""
