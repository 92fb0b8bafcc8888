SELECT DISTINCT arrival_no, minutes,
       CASE WHEN minutes IS NULL OR NOT contains(minutes, ':') THEN 'missing'
            WHEN regexp_full_match(m, '[+-]?[0-9]{1,9}')
             AND regexp_full_match(s, '[+-]?[0-9]{1,9}') THEN 'ok'
            ELSE 'malformed' END AS status,
       CASE WHEN status = 'ok' THEN printf('%.1f', m::BIGINT + s::BIGINT / 60)::DOUBLE END AS min
FROM (
    SELECT *, trim(split_part(minutes, ':', 1), ' ') AS m,
           trim(split_part(minutes, ':', 2), ' ') AS s
    FROM box_feed
)
