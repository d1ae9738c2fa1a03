"""Transaction loading, validation, merging and export."""
