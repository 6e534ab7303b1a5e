-- uses: row_verdicts
SELECT dataset, key_value, count(*) AS count_dup FROM row_verdicts GROUP BY ALL HAVING count_dup > 1
