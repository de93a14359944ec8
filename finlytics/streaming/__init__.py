"""Structured Streaming jobs over the transaction and card-payment feeds.

Every job reads its feed as a stream with a declared schema, keeps progress and state in a
checkpoint below the shared folder, and writes to a durable sink with exactly-once commits.
Run with ``availableNow`` the job processes everything that has arrived and stops; a later run
resumes from the checkpoint, neither losing nor repeating rows.
"""
