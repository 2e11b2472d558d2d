"""Reports on members, visitors, giving and care work."""
