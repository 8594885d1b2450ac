"""DuckDB equivalents of the :mod:`meterledger.llm.queries` reports expressible in plain SQL."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_STRIPPED = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

LINE_DEDUP_REPORT = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (SELECT *, {_ASCII_LOWER.format(_STRIPPED)} AS key FROM lines),
judged AS (
  SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
  FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

NEAR_COPY_REPORT = rf"""
WITH RECURSIVE split AS (
  SELECT doc_id,
    regexp_extract_all({_ASCII_LOWER.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS parts
  FROM documents),
words AS (
  SELECT doc_id, len(parts) AS total, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
  FROM split),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM words QUALIFY place <= greatest(total - 4, 1)),
sizes AS (
  SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
  FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL),
links AS (
  SELECT one, other, 2 * shared = a.size + b.size AS is_equal
  FROM common JOIN sizes AS a ON one = a.doc_id JOIN sizes AS b ON other = b.doc_id
  WHERE 100 * shared >= 75 * (a.size + b.size - shared)),
reachable(doc_id, target) AS (
  SELECT doc_id, doc_id FROM sizes
  UNION
  SELECT doc_id, other FROM reachable JOIN links ON target = one)
SELECT doc_id, size AS n_shingles, min(target) AS component_id,
  coalesce((SELECT min(other) FROM links WHERE one = doc_id AND is_equal), doc_id)
    AS representative_id
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, size"""
