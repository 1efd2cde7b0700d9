-- Every readable time text of the usage log and the subscriptions, with its UTC instant.
SELECT text, local_time - to_minutes(sign * (60 * hours + minutes)) AS instant
FROM (
    SELECT text,
           try_cast(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS local_time,
           if(regexp_matches(text, '-\d\d:\d\d$'), -1, 1) AS sign,
           coalesce(try_cast(regexp_extract(text, '[+-](\d\d):\d\d$', 1) AS INT), 0) AS hours,
           coalesce(try_cast(regexp_extract(text, '[+-]\d\d:(\d\d)$', 1) AS INT), 0) AS minutes
    FROM (
        SELECT created_at AS text FROM generations
        UNION SELECT subscription_start_date FROM subscriptions
    )
    WHERE regexp_full_match(text,
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?')
)
WHERE year(local_time) >= 1
