SELECT * FROM readings WHERE coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900
