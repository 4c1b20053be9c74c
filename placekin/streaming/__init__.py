"""Incremental jobs built on Structured Streaming.

Each job keeps its checkpoint and tables under one state directory. A run processes the data that arrived
since the previous run and then exits, so any scheduler can launch it and retry it after a failure.
"""
