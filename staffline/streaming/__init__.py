"""Structured Streaming jobs over landed lines and insert requests.

Every job runs with a checkpoint folder, so a stopped job restarts where it
left off: file sinks commit through their metadata log, and ``foreachBatch``
sinks are written so that replaying a micro-batch changes nothing.
"""
