WITH ordered AS (
    SELECT subscriber_id, vendor_attrs,
        dense_rank() OVER (PARTITION BY subscriber_id ORDER BY partition_day[:6]) AS batch,
        row_number() OVER (
            PARTITION BY subscriber_id ORDER BY partition_day[:6], received_at NULLS FIRST, vendor_attrs NULLS FIRST
        ) AS place
    FROM readings
    WHERE subscriber_id IS NOT NULL
),
taken AS (
    SELECT *, max(place) FILTER (vendor_attrs IS NULL) OVER (PARTITION BY subscriber_id) AS cleared_at
    FROM ordered
    WHERE batch > 1 OR place = 1
),
pieces AS (
    SELECT subscriber_id, place, unnest(split(vendor_attrs, ';')) AS piece,
        generate_subscripts(split(vendor_attrs, ';'), 1) AS position
    FROM taken
    WHERE place > coalesce(cleared_at, 0)
),
entries AS (
    SELECT subscriber_id, split_part(piece, '=', 1) AS name,
        CASE WHEN contains(piece, '=') THEN substr(piece, strpos(piece, '=') + 1) END AS value
    FROM pieces
    WHERE piece <> ''
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, name ORDER BY place DESC, position DESC) = 1
),
maps AS (SELECT subscriber_id, list({'name': name, 'value': value} ORDER BY name) AS attrs FROM entries GROUP BY ALL),
endings AS (SELECT subscriber_id, bool_or(place > coalesce(cleared_at, 0)) AS has_map FROM taken GROUP BY ALL)
SELECT subscriber_id, CASE WHEN has_map THEN coalesce(attrs, []) END AS attrs
FROM endings LEFT JOIN maps USING (subscriber_id)
