SELECT *,
    CASE
        WHEN input_counter >= 900 AND output_counter >= 900 THEN 'both'
        WHEN input_counter >= 900 THEN 'input'
        ELSE 'output'
    END AS reason
FROM readings
WHERE input_counter >= 900 OR output_counter >= 900
