"""Mission log ingestion, standard queries, launch map and dashboard."""
