-- uses: row_verdicts
SELECT dataset, key_value, bad.load_seq AS first_load_seq, min(good.load_seq) AS valid_load_seq, count(*) AS valid_rows
FROM row_verdicts bad JOIN row_verdicts good USING (dataset, key_value)
WHERE key_value <> '' AND bad.is_first AND bad.fault IS NOT NULL AND good.fault IS NULL
GROUP BY ALL
