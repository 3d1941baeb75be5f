"""Jobs that validate mappings and export requests before they run."""
