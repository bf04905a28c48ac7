-- Feeds whose distinct (line_no, raw) set equals that of a feed of the same supplier with a smaller id.
WITH lines AS (
    SELECT DISTINCT feed_id, line_no, raw FROM feed_lines
),
sizes AS (
    SELECT feed_id, count(*) AS lines FROM lines GROUP BY feed_id
),
matches AS (
    SELECT a.feed_id AS feed_id, b.feed_id AS other_id, count(*) AS matched
    FROM lines a
    JOIN lines b ON a.line_no = b.line_no AND a.raw = b.raw AND b.feed_id < a.feed_id
    GROUP BY a.feed_id, b.feed_id
)
SELECT m.feed_id, fa.supplier_id, min(m.other_id) AS first_feed_id, sa.lines
FROM matches m
JOIN sizes sa ON sa.feed_id = m.feed_id
JOIN sizes sb ON sb.feed_id = m.other_id
JOIN feed_files fa ON fa.feed_id = m.feed_id
JOIN feed_files fb ON fb.feed_id = m.other_id
WHERE fa.supplier_id = fb.supplier_id AND m.matched = sa.lines AND m.matched = sb.lines
GROUP BY m.feed_id, fa.supplier_id, sa.lines
