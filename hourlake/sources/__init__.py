"""Event sources and storage: the archive, the data lake and the warehouse tables."""
