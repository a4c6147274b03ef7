"""Patient data ingestion from uploads and databases, and three register cleaning strategies."""
