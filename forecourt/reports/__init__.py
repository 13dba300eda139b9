"""Reports on raw sales, incremental batches and the star schema."""
