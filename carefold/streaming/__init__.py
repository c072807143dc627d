"""Streaming jobs that update tables incrementally as clinic records arrive.

Forms can arrive years late or contain mistyped future dates, so these jobs do not use watermarks:
one wrong year would make Spark drop all subsequent records as late. State is stored in tables
instead, and every sink is idempotent per micro-batch, so restarts neither lose nor duplicate data.
"""
