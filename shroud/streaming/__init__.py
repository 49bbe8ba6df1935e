"""Micro-batch sinks and the streaming jobs built on them."""
