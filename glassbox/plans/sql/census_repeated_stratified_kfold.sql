SELECT person_id, repeat, label, fold FROM (
    SELECT person_id, CAST(r AS INTEGER) AS repeat, label,
           CAST((row_number() OVER (PARTITION BY r ORDER BY label, h, person_id) - 1) % 5 AS INTEGER) AS fold
    FROM (
        SELECT person_id, label, r,
               ('0x' || substr(md5('0:stratkfold:' || CAST(r AS VARCHAR) || ':' || CAST(person_id AS VARCHAR)), 1, 13))::BIGINT AS h
        FROM labelled, range(0, 5) t(r)
        WHERE label IS NOT NULL
    )
)
