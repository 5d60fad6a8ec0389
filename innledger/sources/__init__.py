"""Data sources and sinks: downloads, input directories and warehouse tables."""
