"""Structured Streaming versions of the lake's jobs.

Each function takes a streaming DataFrame (files, a message bus or any other
source the caller opens), output folders and a checkpoint folder, and
returns the started ``StreamingQuery``. Outputs are idempotent per micro-
batch, so a restart from the checkpoint loses and doubles nothing.
"""
