"""Jobs: each reads a folder of the feed's tables and returns (and where it loads, writes) a DataFrame."""
