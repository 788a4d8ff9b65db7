"""Streaming: file admission, sinks, triggers, event-time windows and de-duplication."""
