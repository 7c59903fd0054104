"""Table builders, constraint checks, loads, merges and reports over the feed."""
