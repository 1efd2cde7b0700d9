-- Every readable number text of the usage log, with its value.
SELECT text, try_cast(trim(text) AS DOUBLE) AS number
FROM (SELECT credit_cost AS text FROM generations UNION SELECT duration FROM generations)
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(number)
