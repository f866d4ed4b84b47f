"""Row-level logic implemented as native Spark column expressions."""
