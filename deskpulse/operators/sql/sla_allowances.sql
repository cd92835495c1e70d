-- Service-level duration labels decoded to seconds.
SELECT id, priority_level, max_duration, deleted,
       CASE max_duration
           WHEN 'THIRTY_MINUTES' THEN 1800 WHEN 'ONE_HOUR' THEN 3600 WHEN 'FOUR_HOURS' THEN 14400
           WHEN 'ONE_DAY' THEN 86400 WHEN 'THREE_DAYS' THEN 259200 WHEN 'ONE_WEEK' THEN 604800
       END::BIGINT AS sla_seconds
FROM service_level_agreement
