"""Structured Streaming jobs for arriving scrapes, drafts and scorer replies.

Every sink writes one partition per micro-batch (``batch_id=N``) with dynamic
partition overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it; progress and state live in a checkpoint
folder, so a restarted query resumes where it stopped.
"""
