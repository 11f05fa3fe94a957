"""Streaming forms: stateful processors and jobs over Structured Streaming inputs."""
