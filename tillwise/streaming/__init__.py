"""Structured Streaming jobs: continuous ingest of landed pages and daily
branch sales kept current from a stream of raw versions."""
