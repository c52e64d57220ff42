"""Per-truck GPS track analyses."""
