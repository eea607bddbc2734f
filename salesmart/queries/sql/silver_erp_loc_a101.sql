-- Locations with plain customer numbers and country codes spelled out.
SELECT
    translate(cid, '-', '') AS cid,
    coalesce(
        MAP {'us': 'United States', 'usa': 'United States', 'de': 'Germany'}
            [lower(trim(cntry, ' '))],
        trim(nullif(cntry, ''), ' '),
        'n/a'
    ) AS cntry,
    TIMESTAMP '2026-01-15' AS dwh_create_date
FROM erp_loc_a101
