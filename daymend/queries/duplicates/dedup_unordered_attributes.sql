WITH pieces AS (
    SELECT vendor_attrs, unnest(string_split(vendor_attrs, ';')) AS piece,
        generate_subscripts(string_split(vendor_attrs, ';'), 1) AS position
    FROM (SELECT DISTINCT vendor_attrs FROM readings)
),
entries AS (
    SELECT vendor_attrs, split_part(piece, '=', 1) AS name,
        CASE WHEN contains(piece, '=') THEN substr(piece, strpos(piece, '=') + 1) END AS value
    FROM pieces
    WHERE piece <> ''
    QUALIFY row_number() OVER (PARTITION BY vendor_attrs, name ORDER BY position DESC) = 1
),
maps AS (
    SELECT vendor_attrs, list({'name': name, 'value': value} ORDER BY name) AS entries
    FROM entries
    GROUP BY vendor_attrs
)
SELECT readings.* EXCLUDE (vendor_attrs),
    CASE WHEN vendor_attrs IS NOT NULL THEN coalesce(entries, []) END AS attrs,
    count(*) AS row_count
FROM readings LEFT JOIN maps USING (vendor_attrs)
GROUP BY ALL
