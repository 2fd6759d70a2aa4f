"""Table-level jobs: each function takes (spark, data_dir), reads the stored tables and applies operators."""
