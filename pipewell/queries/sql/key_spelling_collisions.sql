-- uses: row_verdicts
WITH folded AS (
    SELECT *,
        translate(ltrim(trim(key_value, ' '), '0'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS folded_key
    FROM row_verdicts
), groups AS (
    SELECT dataset, folded_key, arg_min(key_value, load_seq) AS first_spelling
    FROM folded WHERE folded_key <> '' GROUP BY ALL HAVING count(DISTINCT key_value) > 1
)
SELECT dataset, key_value, folded_key, count(*) AS row_count, first_spelling
FROM folded JOIN groups USING (dataset, folded_key)
GROUP BY ALL
