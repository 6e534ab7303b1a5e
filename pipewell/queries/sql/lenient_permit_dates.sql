-- uses: permit_day_texts, text_rules
SELECT load_seq,
    CASE WHEN contains(day_text, '0000') THEN NULL
        WHEN regexp_full_match(day_text, mdy) THEN try_strptime(day_text, '%m/%d/%Y')::DATE
        WHEN regexp_full_match(day_text, iso) THEN try_cast(day_text AS DATE) END AS permit_approval_date
FROM permit_day_texts, text_rules
