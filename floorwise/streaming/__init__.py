"""Streaming monitors that incrementally update a stored result.

Rows can arrive weeks late and must still be counted, so no monitor sets a watermark. Results
don't depend on arrival order, micro-batch boundaries or restarts.
"""
