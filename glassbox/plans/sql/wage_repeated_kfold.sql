SELECT respondent_id, repeat, fold FROM (
    SELECT respondent_id, CAST(r AS INTEGER) AS repeat,
           CAST((row_number() OVER (PARTITION BY r ORDER BY h, respondent_id) - 1) % 5 AS INTEGER) AS fold
    FROM (
        SELECT respondent_id, r,
               ('0x' || substr(md5('0:kfold:' || CAST(r AS VARCHAR) || ':' || CAST(respondent_id AS VARCHAR)), 1, 13))::BIGINT AS h
        FROM ok, range(0, 5) t(r)
    )
)
