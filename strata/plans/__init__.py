"""Job plans: persisted layer runs and one `(spark, data_dir)` function per query."""
