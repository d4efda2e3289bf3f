-- The raw tickets with each readable serial as a number.
SELECT *,
       CASE WHEN regexp_full_match(created_at, ' *[0-9]+(\.[0-9]+)? *')
             AND try_cast(created_at AS DECIMAL(30, 20)) BETWEEN 61 AND 2958465
            THEN try_cast(created_at AS DECIMAL(30, 20)) END AS created_serial,
       CASE WHEN regexp_full_match(resolved_at, ' *[0-9]+(\.[0-9]+)? *')
             AND try_cast(resolved_at AS DECIMAL(30, 20)) BETWEEN 61 AND 2958465
            THEN try_cast(resolved_at AS DECIMAL(30, 20)) END AS resolved_serial
FROM tickets
