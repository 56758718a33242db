"""Batch jobs that write warehouse tables, and the daily pipeline that orchestrates them."""
