"""End-to-end jobs that wire sources, operators and sinks together."""
