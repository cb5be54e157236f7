"""Structured Streaming jobs for the quote feed and incoming files.

Late messages are always processed, so no job sets a watermark. Each job's tables depend only on
which messages have arrived, regardless of arrival order, batch boundaries or restarts.
"""
