"""Structured Streaming jobs that keep warehouse tables up to date as files arrive."""
