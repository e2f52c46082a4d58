"""Jobs that build, load and release the warehouse tables. Each is safe to rerun after an interruption."""
