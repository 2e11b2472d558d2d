"""Streaming jobs that update tables incrementally as extracts arrive.

The jobs persist their state in tables instead of using watermarks, because a row may arrive days
late and must still be processed. Results are independent of arrival order, micro-batch boundaries
and batch replays after a failure.
"""
