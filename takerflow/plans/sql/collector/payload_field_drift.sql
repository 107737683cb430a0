WITH objects AS (
    SELECT row_number() OVER () AS object_no, *
    FROM (
        SELECT exchange_name,
            (make_timestamp(epoch_us(polled_at)) + INTERVAL 9 HOUR)::DATE AS day_kst,
            unnest(json_extract(page, '$[*]')) AS element
        FROM (SELECT DISTINCT * FROM bodies WHERE body_reason IS NULL)
    )
    WHERE json_type(element) = 'OBJECT'
), fields AS (
    SELECT object_no, exchange_name, day_kst, field_name,
        CASE arg_max(kind, place)
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END AS json_type
    FROM (
        SELECT object_no, exchange_name, day_kst,
            unnest(json_keys(element)) AS field_name,
            unnest(json_type(element, '$.*')) AS kind,
            generate_subscripts(json_keys(element), 1) AS place
        FROM objects
    )
    GROUP BY object_no, exchange_name, day_kst, field_name
), counts AS (
    SELECT exchange_name, day_kst, field_name, json_type, count(*) AS n FROM fields GROUP BY ALL
)
SELECT exchange_name, day_kst, field_name, json_type,
    coalesce(n, 0) AS record_count, record_count / total AS record_share, first_day_kst
FROM (SELECT exchange_name, day_kst, count(*) AS total FROM objects GROUP BY ALL)
JOIN (
    SELECT exchange_name, field_name, json_type, min(day_kst) AS first_day_kst
    FROM counts
    GROUP BY ALL
) USING (exchange_name)
LEFT JOIN counts USING (exchange_name, day_kst, field_name, json_type)
WHERE day_kst >= first_day_kst
