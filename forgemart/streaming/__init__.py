"""Structured Streaming jobs that incrementally update warehouse tables.

Events can arrive weeks late and must not be dropped, so no watermark is used. Without one, Spark's
state store would have to retain the full history. These jobs keep their state in warehouse tables
instead, and each micro-batch reads only the state it affects.
"""
