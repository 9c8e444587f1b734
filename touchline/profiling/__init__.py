"""Data profiling for exports: formats, missing values, duplicates, links and timing."""
