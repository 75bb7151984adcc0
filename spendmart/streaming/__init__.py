"""Structured Streaming jobs that keep warehouse tables up to date as order lines and changes arrive."""
