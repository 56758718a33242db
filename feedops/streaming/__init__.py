"""Incremental jobs that consume a stream and keep warehouse tables up to date."""
