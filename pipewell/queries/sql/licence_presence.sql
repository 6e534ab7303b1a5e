SELECT load_seq, licence_number IS NULL AS is_null, licence_number = '' AS is_empty,
    coalesce(licence_number, '') = '' AS is_blank
FROM segments_raw
