-- uses: company_name_variants
WITH RECURSIVE pairs AS (
    SELECT name_a, name_b FROM company_name_variants WHERE least(len(name_a), len(name_b)) >= 6 * edit_distance
), links(name, other) AS (
    SELECT name_a, name_b FROM pairs UNION SELECT name_b, name_a FROM pairs
), chained(name, other) AS (
    SELECT * FROM links
    UNION
    SELECT chained.name, links.other FROM chained JOIN links ON links.name = chained.other
)
SELECT own.name, first(other ORDER BY member.n DESC, other) AS canonical_name, own.n AS name_rows,
    sum(member.n)::BIGINT AS group_rows, false AS is_doubtful
FROM chained JOIN folded_company_names own USING (name) JOIN folded_company_names member ON member.name = other
GROUP BY ALL
UNION ALL
SELECT own.name, first(near.name ORDER BY near.n DESC, near.name), own.n, own.n, true
FROM folded_company_names own
JOIN company_name_variants ON own.name IN (name_a, name_b)
JOIN folded_company_names near ON near.name IN (name_a, name_b)
WHERE own.name NOT IN (SELECT name FROM links)
GROUP BY ALL
