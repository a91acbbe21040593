"""DataFrame -> DataFrame operators: enrichment, KPIs, data quality, manifests."""
