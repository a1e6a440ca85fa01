SELECT * FROM silver_enriched_events
