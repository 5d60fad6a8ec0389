"""Entity resolution and similarity matching: operator groups, key lineage, duplicates and peers."""
