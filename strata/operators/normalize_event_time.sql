SELECT event_id, event_ts AS event_ts_text, parsed_ts AS event_ts FROM event_time_parsed
