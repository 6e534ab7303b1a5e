SELECT load_seq, r.licence_number, correction_id, (epoch_us(issued_at) - epoch_us(loaded_at)) // 1000000 AS wait_seconds
FROM well_failures_raw r
LEFT JOIN (SELECT DISTINCT * FROM depth_corrections) c
    ON c.licence_number = r.licence_number AND issued_at BETWEEN loaded_at AND loaded_at + INTERVAL 720 HOURS
WHERE r.licence_number <> ''
