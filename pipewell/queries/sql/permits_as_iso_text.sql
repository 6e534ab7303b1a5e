-- uses: strict_permit_dates
SELECT load_seq, permit_approval_date::TEXT AS iso_text FROM strict_permit_dates
