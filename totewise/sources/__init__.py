"""Readers and writers of the warehouse tables."""
