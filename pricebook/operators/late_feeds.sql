-- Feeds overtaken by a later-issued feed of the same supplier that arrived earlier.
SELECT
    f.feed_id,
    f.supplier_id,
    count(DISTINCT g.feed_id) AS overtaken_by,
    CAST(floor((epoch_us(f.received_at) - epoch_us(f.issued_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM feed_files f
JOIN feed_files g
  ON g.supplier_id = f.supplier_id
 AND (g.issued_at > f.issued_at OR (g.issued_at = f.issued_at AND g.feed_id > f.feed_id))
 AND g.received_at < f.received_at
GROUP BY f.feed_id, f.supplier_id, f.issued_at, f.received_at
