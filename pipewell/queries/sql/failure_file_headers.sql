-- uses: missing_value_profile
SELECT column_no, column_name, non_null_count FROM missing_value_profile WHERE dataset = 'wells'
