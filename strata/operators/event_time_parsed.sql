-- Raw log rows with the event time and the four numeric columns parsed (DuckDB).
-- Event time forms: ISO-8601 (T or space, optional fraction, optional Z or +hh:mm),
-- dd/MM/yyyy HH:mm:ss, yyyyMMddHHmmss, epoch seconds of 1 to 10 digits.
SELECT *,
  CASE
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S')
        - CASE
            WHEN NOT regexp_full_match(t, '.*[+-][0-9]{2}:[0-9]{2}') THEN to_seconds(0)
            WHEN CAST(substr(t, length(t) - 4, 2) AS INTEGER) <= 23 AND CAST(substr(t, length(t) - 1, 2) AS INTEGER) <= 59
              THEN to_seconds((CASE WHEN substr(t, length(t) - 5, 1) = '+' THEN 1 ELSE -1 END)
                 * (CAST(substr(t, length(t) - 4, 2) AS INTEGER) * 3600 + CAST(substr(t, length(t) - 1, 2) AS INTEGER) * 60))
          END
    WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%d/%m/%Y %H:%M:%S')
    WHEN regexp_full_match(t, '[0-9]{14}') THEN try_strptime(t, '%Y%m%d%H%M%S')
    WHEN regexp_full_match(t, '[0-9]{1,10}') THEN make_timestamp(CAST(t AS BIGINT) * 1000000)
  END AS parsed_ts,
  CASE WHEN regexp_full_match(status_code, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(status_code) AS INTEGER) END AS parsed_status,
  CASE WHEN regexp_full_match(bytes_sent, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(bytes_sent) AS INTEGER) END AS parsed_bytes,
  CASE WHEN regexp_full_match(response_time_ms, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(response_time_ms) AS INTEGER) END AS parsed_latency,
  CASE WHEN regexp_full_match(is_suspicious, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(is_suspicious) AS INTEGER) END AS parsed_flag
FROM (SELECT *, trim(event_ts) AS t FROM logs_web) AS raw
