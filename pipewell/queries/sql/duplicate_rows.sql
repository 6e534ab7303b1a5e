-- uses: row_verdicts
SELECT dataset, row_id, key_value, row_number() OVER same_key AS row_num, min(row_id) OVER same_key AS kept_row_id
FROM row_verdicts
WINDOW same_key AS (PARTITION BY dataset, key_value ORDER BY row_id)
QUALIFY row_num > 1
