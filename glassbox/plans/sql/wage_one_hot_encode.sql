SELECT c.respondent_id, kept.source_column || '_' || kept.level AS feature,
       CASE WHEN c.v = kept.level THEN 1.0 ELSE 0.0 END AS value
FROM cat_long c JOIN kept USING (source_column)
