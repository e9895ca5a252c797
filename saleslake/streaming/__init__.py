"""Structured Streaming jobs that process landed files as they arrive.

Landed files are read with the file stream source, oldest modification time
first, so files are processed in landing order.  Progress lives in a
checkpoint folder under the cluster's shared checkpoint directory, so a job
that stops (or loses executors) resumes where it left off without losing or
repeating rows.
"""
