"""Structured Streaming versions of the landing, labelling and log jobs.

Each job reads its table folder as a file stream, keeps its progress in a
checkpoint under the shared checkpoint folder and writes with an exactly-once
sink, so stopping and restarting it neither loses nor repeats rows.
"""
