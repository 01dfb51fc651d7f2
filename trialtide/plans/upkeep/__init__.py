"""Incremental maintenance of persisted tables as new snapshots, exports and corrections arrive."""
