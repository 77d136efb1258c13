"""Climate and wind-prospecting products computed from the fact table."""
