-- Every investor, cleaned.
SELECT * REPLACE (
    lower(trim(email, ' ')) AS email,
    trim(full_name, ' ') AS full_name,
    trim(country, ' ') AS country,
    CASE WHEN regexp_full_match(created_at, ' *[0-9]+(\.[0-9]+)? *')
          AND try_cast(created_at AS DECIMAL(30, 20)) BETWEEN 61 AND 2958465
         THEN (DATE '1899-12-30' + round(try_cast(created_at AS DECIMAL(30, 20)))::INT)::TIMESTAMP
    END AS created_at)
FROM investors
