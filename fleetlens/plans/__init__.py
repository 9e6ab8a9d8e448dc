"""Reports: DataFrame functions plus jobs of (spark, data_dir)."""
