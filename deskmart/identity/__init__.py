"""Identity resolution for attribution gaps. Results are suggestions for manual review; nothing is re-attributed."""
