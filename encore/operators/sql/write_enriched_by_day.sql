WITH {accepted_enriched}
SELECT *, CAST(listen_time AS DATE) AS day FROM enriched
