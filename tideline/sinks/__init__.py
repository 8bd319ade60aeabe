"""Writers for files, topics, key-value hashes, search indexes and databases."""
