"""Source table readers for full scans, file streams and incremental deliveries."""
