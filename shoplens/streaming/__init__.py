"""Structured Streaming jobs over log files dropped into a spool folder.

Every query keeps its progress in a checkpoint folder, so it can be stopped
and restarted any number of times without losing or repeating a file. The
jobs run with ``availableNow`` triggers (drain what is there, then stop) or
continuous processing-time triggers, as the caller chooses.
"""
