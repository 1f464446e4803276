"""Streaming scorers, their checkpointed sinks and stateful monitors."""
