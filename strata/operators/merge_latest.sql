SELECT ip, _id, source, risk_level, threat_type, last_seen
FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY seen DESC NULLS LAST,
    CASE WHEN seen IS NOT NULL THEN rpad(regexp_extract(last_seen, '\.([0-9]{1,18})', 1), 18, '0') END DESC, _id) AS rn
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(trim(last_seen), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
        THEN try_strptime(substr(trim(last_seen), 1, 10) || ' ' || substr(trim(last_seen), 12, 8), '%Y-%m-%d %H:%M:%S')
          - CASE
              WHEN NOT regexp_full_match(trim(last_seen), '.*[+-][0-9]{2}:[0-9]{2}') THEN to_seconds(0)
              WHEN CAST(substr(trim(last_seen), length(trim(last_seen)) - 4, 2) AS INTEGER) <= 23
                   AND CAST(substr(trim(last_seen), length(trim(last_seen)) - 1, 2) AS INTEGER) <= 59
                THEN to_seconds((CASE WHEN substr(trim(last_seen), length(trim(last_seen)) - 5, 1) = '+' THEN 1 ELSE -1 END)
                  * (CAST(substr(trim(last_seen), length(trim(last_seen)) - 4, 2) AS INTEGER) * 3600
                     + CAST(substr(trim(last_seen), length(trim(last_seen)) - 1, 2) AS INTEGER) * 60))
            END
      END AS seen
    FROM ip_reputation
    WHERE ip IS NOT NULL
  ) AS parsed
) AS ranked
WHERE rn = 1
