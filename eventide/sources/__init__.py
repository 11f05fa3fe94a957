"""Readers: parquet tables, text files, broker topics and generated inputs."""
