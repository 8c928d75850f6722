"""Writers: CSV, JSON Lines, JSON arrays, keyed and snapshot tables."""
