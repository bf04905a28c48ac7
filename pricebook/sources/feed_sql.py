"""Plain SQL statements of the feed rules, for checking the jobs on DuckDB.

They state, over the tables registered as views under their own names, what
the scan, the merges and the price list return. The Windows-1251 byte table
is built from Python's codec, so it is exactly the one the jobs use.
"""

from __future__ import annotations


def _byte_table(codec: str) -> str:
    entries = []
    for byte in range(256):
        text = bytes([byte]).decode(codec, errors="ignore")
        entries.append(f"chr({ord(text)})" if text and byte else "''")
    return "[" + ", ".join(entries) + "]"


# One well-formed UTF-8 character as upper-case hex pairs, else any single byte.
UTF8_TOKEN = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|.."
)
INTEGER_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ORDER = "issued_at, feed_id, line_no"


def integer_rule(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '{INTEGER_PATTERN}') THEN TRY_CAST(trim({x}) AS BIGINT) END"


def number_rule(x: str) -> str:
    t = f"trim(replace({x}, ',', '.'))"
    return (
        f"CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


FEED_TEXT_CTE = f"""
register AS (
    SELECT feed_id, supplier_id, issued_at, file_name,
           CASE WHEN encoding IS NULL THEN 'latin-1' ELSE lower(encoding) END AS charset
    FROM feed_files
),
distinct_lines AS (
    SELECT DISTINCT feed_id, line_no, raw FROM feed_lines
),
decoded AS (
    SELECT l.feed_id, l.line_no, r.supplier_id, r.issued_at, r.file_name,
      CASE
        WHEN r.charset IN ('utf-8', 'utf8') THEN coalesce(
            try(decode(l.raw)),
            decode(unhex(array_to_string(list_filter(
                regexp_extract_all(hex(l.raw), '{UTF8_TOKEN}'),
                lambda t: length(t) > 2 OR t < '80'), ''))))
        WHEN r.charset IN ('cp1251', 'windows-1251') THEN array_to_string(list_transform(
            regexp_extract_all(hex(l.raw), '..'),
            lambda h: {_byte_table("cp1251")}[('0x' || h)::INTEGER + 1]), '')
        ELSE array_to_string(list_transform(
            regexp_extract_all(hex(l.raw), '..'), lambda h: chr(('0x' || h)::INTEGER)), '')
      END AS text
    FROM distinct_lines l JOIN register r USING (feed_id)
),
feed_text AS (
    SELECT feed_id, line_no, supplier_id, issued_at, file_name,
      rtrim(CASE WHEN line_no = 1 AND starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END,
            chr(13) || chr(10)) AS line
    FROM decoded
),
records AS (
    SELECT feed_id, line_no, supplier_id, issued_at, file_name, line,
           substr(line, 1, 1) AS record_type, string_split(line, ';') AS f
    FROM feed_text WHERE line <> '' AND substr(line, 1, 1) IN ('A', 'Z')
),
article_changes AS (
    SELECT supplier_id, issued_at, feed_id, line_no, f[3] AS article_no, coalesce(f[4], '') AS name,
           nullif(f[6], '') AS unit, {integer_rule("f[8]")} AS price_type, {number_rule("f[9]")} AS price_value,
           line AS raw_line
    FROM records WHERE record_type = 'A' AND len(f) >= 3
),
step_changes AS (
    SELECT supplier_id, issued_at, feed_id, line_no, f[3] AS article_no, f[4] AS step_code,
           f[6] AS description, {integer_rule("f[8]")} AS price_kind, f[9] AS sign,
           {integer_rule("f[10]")} AS base_price_type, {number_rule("f[12]")} AS value,
           {number_rule("f[15]")} AS min_quantity, {number_rule("f[16]")} AS max_quantity, line AS raw_line
    FROM records WHERE record_type = 'Z' AND len(f) >= 6
),
merged_articles AS (
    SELECT supplier_id, article_no,
      coalesce(last(name ORDER BY {ORDER}) FILTER (WHERE name <> ''), '') AS name,
      last(unit ORDER BY {ORDER}) FILTER (WHERE unit IS NOT NULL) AS unit,
      last(price_value ORDER BY {ORDER}) FILTER (WHERE price_type IN (1, 9) AND price_value IS NOT NULL) AS list_price,
      last(price_value ORDER BY {ORDER}) FILTER (WHERE price_type = 2 AND price_value IS NOT NULL) AS purchase_price,
      last(raw_line ORDER BY {ORDER}) AS raw_line
    FROM article_changes GROUP BY supplier_id, article_no
),
ranked_steps AS (
    SELECT *, row_number() OVER (
        PARTITION BY supplier_id, article_no, step_code
        ORDER BY issued_at DESC, feed_id DESC, line_no DESC) AS newest
    FROM step_changes
),
merged_steps AS (
    SELECT supplier_id, article_no, step_code, description, price_kind, sign, base_price_type, value,
           min_quantity, max_quantity, raw_line
    FROM ranked_steps WHERE newest = 1
)
"""

FEED_SCAN_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT feed_id, line_no, supplier_id, issued_at, line FROM feed_text WHERE line <> ''
"""

MERGE_ARTICLES_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT * FROM merged_articles
"""

MERGE_PRICE_STEPS_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT * FROM merged_steps
"""


def _rnd(x: str) -> str:
    return f"(printf('%.2f', {x})::DOUBLE + 0e0)"


def price_list_sql(overhead: float = 12.5, quantity: float | None = 20.0) -> str:
    """The price list at one overhead and quantity (None matches at 1, without totals), as SQL."""
    match_at = 1.0 if quantity is None else float(quantity)
    q = f"CAST({match_at!r} AS DOUBLE)"
    o = f"CAST({float(overhead)!r} AS DOUBLE)"
    positive = quantity is not None and quantity > 0

    def total(x: str) -> str:
        return _rnd(f"{x} * {q}") if positive else "CAST(NULL AS DOUBLE)"

    return f"""WITH {FEED_TEXT_CTE},
tiers AS (
    SELECT supplier_id, article_no, base_price_type, value, min_quantity, step_code,
           coalesce(min_quantity, 0e0) AS lo, coalesce(max_quantity, 'inf'::DOUBLE) AS hi
    FROM merged_steps WHERE price_kind = 1 AND base_price_type IN (1, 2)
),
picked AS (
    SELECT supplier_id, article_no, base_price_type,
      first(value ORDER BY min_quantity NULLS FIRST, step_code) AS entry_value,
      first(value ORDER BY min_quantity NULLS FIRST, step_code) FILTER (WHERE lo <= {q} AND {q} <= hi) AS band_value,
      count(*) FILTER (WHERE lo <= {q} AND {q} <= hi) AS band_steps
    FROM tiers GROUP BY supplier_id, article_no, base_price_type
),
resolved AS (
    SELECT a.supplier_id, a.article_no, a.name, a.unit,
      coalesce(CASE WHEN l.band_steps > 0 THEN l.band_value END, a.list_price, l.entry_value) AS list_price,
      coalesce(CASE WHEN p.band_steps > 0 THEN p.band_value END, a.purchase_price, p.entry_value) AS purchase_price
    FROM merged_articles a
    LEFT JOIN picked l ON l.supplier_id = a.supplier_id AND l.article_no = a.article_no AND l.base_price_type = 1
    LEFT JOIN picked p ON p.supplier_id = a.supplier_id AND p.article_no = a.article_no AND p.base_price_type = 2
),
measured AS (
    SELECT *,
      CASE WHEN list_price > 0 AND purchase_price IS NOT NULL AND purchase_price <> 0
           THEN {_rnd("(1e0 - purchase_price / list_price) * 100e0")} END AS supplier_discount_pct,
      {o} AS overhead_pct,
      {_rnd(f"purchase_price * (1e0 + {o} / 100e0)")} AS calculated_purchase_price
    FROM resolved
),
priced AS (
    SELECT *, coalesce(list_price, calculated_purchase_price) AS sale_price FROM measured
)
SELECT supplier_id, article_no, name, unit, list_price, supplier_discount_pct, purchase_price, overhead_pct,
  calculated_purchase_price,
  CASE WHEN calculated_purchase_price IS NOT NULL AND calculated_purchase_price <> 0 AND sale_price IS NOT NULL
       THEN {_rnd("(sale_price / calculated_purchase_price - 1e0) * 100e0")} END AS markup_pct,
  sale_price,
  {q if positive else "CAST(NULL AS DOUBLE)"} AS quantity,
  {total("list_price")} AS total_list_price,
  {total("purchase_price")} AS total_purchase_price,
  {total("calculated_purchase_price")} AS total_calculated_purchase_price,
  {total("sale_price")} AS total_sale_price
FROM priced
"""


PRICE_LIST_SQL = price_list_sql()
PRICE_FEED_SQL = price_list_sql(0.0, None)
SELECT_ARTICLE_SQL = f"SELECT * FROM ({price_list_sql(0.0, None)}) WHERE article_no = 'MZ-CU-0001'"

ROUTE_RECORDS_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT feed_id, line_no, supplier_id, record_type, CAST(len(f) AS BIGINT) AS n_fields FROM records
"""

EXTRACT_ARTICLES_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT feed_id, line_no, supplier_id, article_no, name, unit, price_type, price_value, raw_line
FROM article_changes
"""

EXTRACT_PRICE_STEPS_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT feed_id, line_no, supplier_id, article_no, step_code, description, price_kind, sign, base_price_type,
       value, min_quantity, max_quantity, raw_line
FROM step_changes
"""

CLASSIFY_PRICES_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT feed_id, line_no, supplier_id, article_no, price_type,
       CASE WHEN price_type IN (1, 9) THEN price_value END AS list_price,
       CASE WHEN price_type = 2 THEN price_value END AS purchase_price
FROM article_changes
"""

VALIDATE_RECORDS_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT feed_id, line_no, file_name, 'too few fields' AS reason, line AS raw_line
FROM records WHERE (record_type = 'A' AND len(f) < 3) OR (record_type = 'Z' AND len(f) < 6)
"""

FIRST_ARTICLE_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT supplier_id, min(article_no) AS first_article_no FROM merged_articles GROUP BY supplier_id
"""

ORPHAN_STEPS_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT s.* FROM merged_steps s
WHERE NOT EXISTS (
    SELECT 1 FROM merged_articles a WHERE a.supplier_id = s.supplier_id AND a.article_no = s.article_no)
"""

ARTICLE_AVAILABILITY_SQL = f"""WITH {FEED_TEXT_CTE},
request_keys AS (SELECT DISTINCT supplier_id, article_no FROM price_requests)
SELECT k.supplier_id, k.article_no, a.article_no IS NOT NULL AS found,
       CASE WHEN a.article_no IS NOT NULL THEN 'Article found, stock level unknown' END AS status
FROM request_keys k
LEFT JOIN merged_articles a ON a.supplier_id = k.supplier_id AND a.article_no = k.article_no
"""

UNKNOWN_REQUESTS_SQL = f"""WITH {FEED_TEXT_CTE},
counted AS (
    SELECT supplier_id, article_no, count(DISTINCT request_id) AS requests
    FROM price_requests GROUP BY supplier_id, article_no
)
SELECT c.supplier_id, c.article_no, c.requests,
       EXISTS (SELECT 1 FROM merged_steps s WHERE s.supplier_id = c.supplier_id AND s.article_no = c.article_no) AS orphan
FROM counted c
WHERE NOT EXISTS (
    SELECT 1 FROM merged_articles a WHERE a.supplier_id = c.supplier_id AND a.article_no = c.article_no)
"""


def quote_requests_sql(overhead: float = 12.5) -> str:
    """Every distinct request priced at its own quantity, as SQL."""
    o = f"CAST({float(overhead)!r} AS DOUBLE)"
    q = "coalesce(quantity, 1e0)"
    positive = "(found AND quantity > 0)"

    def total(x: str) -> str:
        return f"CASE WHEN {positive} THEN {_rnd(f'{x} * quantity')} END"

    return f"""WITH {FEED_TEXT_CTE},
requests AS (
    SELECT DISTINCT ON (request_id) request_id, order_ref, supplier_id, article_no, quantity
    FROM price_requests ORDER BY request_id
),
tiers AS (
    SELECT supplier_id, article_no, base_price_type, value, min_quantity, step_code,
           coalesce(min_quantity, 0e0) AS lo, coalesce(max_quantity, 'inf'::DOUBLE) AS hi
    FROM merged_steps WHERE price_kind = 1 AND base_price_type IN (1, 2)
),
matching AS (
    SELECT r.request_id, t.base_price_type, t.value,
           row_number() OVER (PARTITION BY r.request_id, t.base_price_type
                              ORDER BY t.min_quantity NULLS FIRST, t.step_code) AS place
    FROM requests r
    JOIN tiers t ON t.supplier_id = r.supplier_id AND t.article_no = r.article_no
     AND t.lo <= {q.replace("quantity", "r.quantity")} AND {q.replace("quantity", "r.quantity")} <= t.hi
),
band AS (SELECT request_id, base_price_type, value FROM matching WHERE place = 1),
entry AS (
    SELECT supplier_id, article_no, base_price_type,
           first(value ORDER BY min_quantity NULLS FIRST, step_code) AS value
    FROM tiers GROUP BY supplier_id, article_no, base_price_type
),
resolved AS (
    SELECT r.request_id, r.order_ref, a.article_no IS NOT NULL AS found, r.supplier_id, r.article_no,
           a.name, a.unit, r.quantity,
           CASE WHEN a.article_no IS NOT NULL THEN coalesce(bl.value, a.list_price, el.value) END AS list_price,
           CASE WHEN a.article_no IS NOT NULL THEN coalesce(bp.value, a.purchase_price, ep.value) END AS purchase_price
    FROM requests r
    LEFT JOIN merged_articles a ON a.supplier_id = r.supplier_id AND a.article_no = r.article_no
    LEFT JOIN band bl ON bl.request_id = r.request_id AND bl.base_price_type = 1
    LEFT JOIN band bp ON bp.request_id = r.request_id AND bp.base_price_type = 2
    LEFT JOIN entry el ON el.supplier_id = r.supplier_id AND el.article_no = r.article_no AND el.base_price_type = 1
    LEFT JOIN entry ep ON ep.supplier_id = r.supplier_id AND ep.article_no = r.article_no AND ep.base_price_type = 2
),
measured AS (
    SELECT *,
      CASE WHEN list_price > 0 AND purchase_price IS NOT NULL AND purchase_price <> 0
           THEN {_rnd("(1e0 - purchase_price / list_price) * 100e0")} END AS supplier_discount_pct,
      {o} AS overhead_pct,
      {_rnd(f"purchase_price * (1e0 + {o} / 100e0)")} AS calculated_purchase_price
    FROM resolved
),
priced AS (
    SELECT *, coalesce(list_price, calculated_purchase_price) AS sale_price FROM measured
)
SELECT request_id, order_ref, found, supplier_id, article_no, name, unit, list_price, supplier_discount_pct,
  purchase_price, overhead_pct, calculated_purchase_price,
  CASE WHEN calculated_purchase_price IS NOT NULL AND calculated_purchase_price <> 0 AND sale_price IS NOT NULL
       THEN {_rnd("(sale_price / calculated_purchase_price - 1e0) * 100e0")} END AS markup_pct,
  sale_price,
  CASE WHEN {positive} THEN quantity END AS quantity,
  {total("list_price")} AS total_list_price,
  {total("purchase_price")} AS total_purchase_price,
  {total("calculated_purchase_price")} AS total_calculated_purchase_price,
  {total("sale_price")} AS total_sale_price
FROM priced
"""


QUOTE_REQUESTS_SQL = quote_requests_sql()

ORDER_TOTALS_SQL = f"""SELECT order_ref, count(*) AS lines, count(*) FILTER (WHERE NOT found) AS unknown_lines,
  count(total_sale_price) AS priced_lines, sum(total_sale_price) AS total_sale,
  sum(total_calculated_purchase_price) AS total_calculated,
  sum(total_sale_price) - sum(total_calculated_purchase_price) AS margin
FROM ({QUOTE_REQUESTS_SQL}) quotes GROUP BY order_ref
"""


def _columns(sql: str, columns: str, where: str = "") -> str:
    return f"SELECT {columns} FROM ({sql}) priced {where}"


RESOLVE_PRICES_SQL = _columns(price_list_sql(0.0, None), "supplier_id, article_no, list_price, purchase_price")
SUPPLIER_DISCOUNT_SQL = _columns(
    price_list_sql(0.0, None), "supplier_id, article_no, list_price, purchase_price, supplier_discount_pct"
)
CALCULATED_PURCHASE_SQL = _columns(
    price_list_sql(0.0, None), "supplier_id, article_no, purchase_price, overhead_pct, calculated_purchase_price"
)
SALE_PRICE_SQL = _columns(
    price_list_sql(0.0, None), "supplier_id, article_no, list_price, calculated_purchase_price, sale_price"
)
MARKUP_SQL = _columns(
    price_list_sql(0.0, None), "supplier_id, article_no, sale_price, calculated_purchase_price, markup_pct"
)
LINE_TOTALS_SQL = _columns(
    price_list_sql(0.0, 20.0),
    "supplier_id, article_no, quantity, total_list_price, total_purchase_price, "
    "total_calculated_purchase_price, total_sale_price",
)
ROUND_PRICES_SQL = PRICE_LIST_SQL
NEGATIVE_MARKUP_ARTICLES_SQL = _columns(
    PRICE_LIST_SQL,
    "supplier_id, article_no, list_price, calculated_purchase_price, sale_price, markup_pct",
    "WHERE markup_pct < 0",
)
PRICE_LIST_QUANTITY_GRID_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({price_list_sql(0.0, q)}) grid" for q in (1.0, 10.0, 50.0, 250.0, 1000.0)
)

ENTRY_TIER_PRICE_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT supplier_id, article_no, base_price_type,
       first(step_code ORDER BY min_quantity NULLS FIRST, step_code) AS step_code,
       first(value ORDER BY min_quantity NULLS FIRST, step_code) AS value
FROM merged_steps WHERE price_kind = 1 AND base_price_type IN (1, 2)
GROUP BY supplier_id, article_no, base_price_type
"""

QUANTITY_TIER_PRICE_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT supplier_id, article_no, base_price_type,
       first(step_code ORDER BY min_quantity NULLS FIRST, step_code) AS step_code,
       first(value ORDER BY min_quantity NULLS FIRST, step_code) AS value
FROM merged_steps
WHERE price_kind = 1 AND base_price_type IN (1, 2)
  AND coalesce(min_quantity, 0e0) <= 1e0 AND 1e0 <= coalesce(max_quantity, 'inf'::DOUBLE)
GROUP BY supplier_id, article_no, base_price_type
"""

CONDITION_STEPS_SQL = f"""WITH {FEED_TEXT_CTE}
SELECT s.supplier_id, s.article_no, s.step_code, s.description, s.price_kind, s.sign, s.base_price_type,
       s.value, s.min_quantity, s.max_quantity,
       EXISTS (SELECT 1 FROM merged_articles a
               WHERE a.supplier_id = s.supplier_id AND a.article_no = s.article_no) AS has_article
FROM merged_steps s WHERE s.price_kind IS NULL OR s.price_kind <> 1
"""

ATTACH_STEPS_SQL = f"""WITH {FEED_TEXT_CTE},
selected AS (
    SELECT a.supplier_id, a.article_no FROM merged_articles a
    WHERE EXISTS (SELECT 1 FROM price_requests r
                  WHERE r.supplier_id = a.supplier_id AND r.article_no = a.article_no)
)
SELECT k.supplier_id, k.article_no, s.step_code, s.value
FROM selected k
LEFT JOIN merged_steps s ON s.supplier_id = k.supplier_id AND s.article_no = k.article_no
"""

REQUEST_KEY_MISMATCHES_SQL = f"""WITH {FEED_TEXT_CTE},
unknown AS (
    SELECT DISTINCT r.supplier_id, r.article_no FROM price_requests r
    WHERE NOT EXISTS (SELECT 1 FROM merged_articles a
                      WHERE a.supplier_id = r.supplier_id AND a.article_no = r.article_no)
)
SELECT u.supplier_id, u.article_no, a.article_no AS candidate
FROM unknown u
JOIN merged_articles a ON a.supplier_id = u.supplier_id
 AND lower(trim(a.article_no)) = lower(trim(u.article_no)) AND a.article_no <> u.article_no
"""

SUPPLIER_CATALOG_SUMMARY_SQL = f"""WITH {FEED_TEXT_CTE},
tiered AS (SELECT DISTINCT supplier_id, article_no FROM merged_steps WHERE price_kind = 1),
orphans AS (
    SELECT s.supplier_id, count(*) AS orphan_steps FROM merged_steps s
    WHERE NOT EXISTS (SELECT 1 FROM merged_articles a
                      WHERE a.supplier_id = s.supplier_id AND a.article_no = s.article_no)
    GROUP BY s.supplier_id
),
rejects AS (
    SELECT supplier_id, count(*) AS rejected FROM records
    WHERE (record_type = 'A' AND len(f) < 3) OR (record_type = 'Z' AND len(f) < 6)
    GROUP BY supplier_id
),
articles AS (
    SELECT a.supplier_id, count(*) AS articles,
           count(*) FILTER (WHERE a.list_price IS NOT NULL) AS with_list,
           count(*) FILTER (WHERE a.purchase_price IS NOT NULL) AS with_purchase,
           count(*) FILTER (WHERE a.list_price IS NOT NULL AND a.purchase_price IS NOT NULL) AS with_both,
           count(t.article_no) AS with_tiers
    FROM merged_articles a
    LEFT JOIN tiered t ON t.supplier_id = a.supplier_id AND t.article_no = a.article_no
    GROUP BY a.supplier_id
),
steps AS (SELECT supplier_id, count(*) AS steps FROM merged_steps GROUP BY supplier_id),
suppliers AS (SELECT supplier_id, count(*) AS feeds FROM feed_files GROUP BY supplier_id)
SELECT p.supplier_id, p.feeds,
       coalesce(a.articles, 0) AS articles, coalesce(a.with_list, 0) AS with_list,
       coalesce(a.with_purchase, 0) AS with_purchase, coalesce(a.with_both, 0) AS with_both,
       coalesce(a.with_tiers, 0) AS with_tiers, coalesce(s.steps, 0) AS steps,
       coalesce(o.orphan_steps, 0) AS orphan_steps, coalesce(r.rejected, 0) AS rejected
FROM suppliers p
LEFT JOIN articles a USING (supplier_id)
LEFT JOIN steps s USING (supplier_id)
LEFT JOIN orphans o USING (supplier_id)
LEFT JOIN rejects r USING (supplier_id)
"""
