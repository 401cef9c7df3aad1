"""End-to-end jobs over a register folder. Each job is a function of (spark, register_dir)."""
