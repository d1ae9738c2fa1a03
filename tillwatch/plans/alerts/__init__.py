"""Alert generation, storage, lookup and review."""
