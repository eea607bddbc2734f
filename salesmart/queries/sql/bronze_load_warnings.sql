-- Problems per line. A layout has a letter per column: text, int, bigint or date.
WITH lines AS (
    SELECT *, string_split(line_text, ',') AS f
    FROM feed_lines
    JOIN (
        VALUES ('crm_cust_info', 'btttttd'), ('crm_prd_info', 'bttitdd'),
            ('crm_sales_details', 'ttbiiiiii'), ('erp_cust_az12', 'tdt'),
            ('erp_loc_a101', 'tt'), ('erp_px_cat_g1v2', 'tttt')
    ) AS layouts (feed, layout) USING (feed)
    WHERE line_no > 1
),
cells AS (
    SELECT lines.*, layout[n] AS kind, trim(f[n], ' ') AS cell
    FROM lines, unnest(generate_series(1, length(layout))) AS positions (n)
),
problems AS (
    SELECT file_path, line_no, feed, line_text, CASE
        WHEN line_text = '' THEN 'empty_line'
        WHEN len(f) < length(layout) THEN 'too_few_fields'
        WHEN len(f) > length(layout) THEN 'too_many_fields'
    END AS problem
    FROM lines
    UNION
    SELECT file_path, line_no, feed, line_text, CASE
        WHEN kind IN ('i', 'b') AND NOT regexp_full_match(cell, '[+-]?\d+') THEN 'bad_integer'
        WHEN kind = 'i' AND try_cast(cell AS INT) IS NULL THEN 'bad_integer'
        WHEN kind = 'b' AND try_cast(cell AS BIGINT) IS NULL THEN 'bad_integer'
        WHEN kind = 'd' AND NOT regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN 'bad_date'
        WHEN kind = 'd' AND coalesce(year(try_cast(cell AS DATE)), 0) < 1 THEN 'bad_date'
    END
    FROM cells
    WHERE cell <> ''
)
SELECT file_path, line_no, problem, feed, line_text FROM problems WHERE problem IS NOT NULL
