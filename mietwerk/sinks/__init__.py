"""Writers: the stored table, per-run feeds and snapshots, text lines."""
