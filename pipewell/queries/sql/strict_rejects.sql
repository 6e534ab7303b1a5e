-- uses: row_verdicts
SELECT dataset, load_seq, key_value, if(is_first, fault, 'duplicate') AS reason
FROM row_verdicts WHERE reason IS NOT NULL
