"""Streaming jobs that incrementally update warehouse tables.

Each job returns an unstarted stream writer to run with ``streaming.control``. No job uses a
watermark: order lines can arrive over a year late, and a single mistyped future date would advance
the watermark past all valid event times.
"""
