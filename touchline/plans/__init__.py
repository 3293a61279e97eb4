"""Batch jobs that read inputs and write warehouse tables. Every job is safe to rerun."""
