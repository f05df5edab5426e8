"""Reference SQL for holdings queries, over views named like the tables (DuckDB).

Text fields are split at tabs; ``\\N`` is NULL and the other escapes are
decoded by splitting on escaped backslash pairs, as the Spark code does.
"""

_DATA_LINES = r"""
raw AS (
  SELECT file_name, line_no, line, string_split(line, chr(9)) AS p
  FROM holdings_lines WHERE line_no > 3
),
typed AS (
  SELECT file_name, line_no, line, p,
         len(p) = 7
         AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AS ok
  FROM raw
),
lines AS (
  SELECT file_name, line_no, line, ok,
         list_transform(p, lambda x: CASE WHEN x = '\N' THEN NULL
              ELSE array_to_string(list_transform(string_split(x, '\\'),
                   lambda s: replace(replace(s, '\t', chr(9)), '\n', chr(10))), '\') END) AS v,
         p
  FROM typed
)"""

PARSE_HOLDINGS_FILE_SQL = f"""
WITH {_DATA_LINES}
SELECT file_name, line_no,
       CASE WHEN ok THEN CAST(p[1] AS BIGINT) END AS egid,
       CASE WHEN ok THEN CAST(p[2] AS BIGINT) END AS hseq,
       CASE WHEN ok THEN v[3] END AS l_price,
       CASE WHEN ok THEN v[4] END AS l_call_num,
       CASE WHEN ok THEN v[5] END AS l_barcode,
       CASE WHEN ok THEN v[6] END AS l_location,
       CASE WHEN ok THEN v[7] END AS l_create_date,
       NOT ok AS malformed,
       CASE WHEN NOT ok THEN line END AS raw
FROM lines
"""

DUPLICATE_BARCODE_COUNTS_SQL = f"""
WITH {_DATA_LINES},
staged AS (SELECT trim(v[5], ' ') AS barcode, CAST(p[2] AS BIGINT) AS hseq FROM lines WHERE ok)
SELECT barcode, count(*) AS n, count(DISTINCT hseq) AS n_hseq
FROM staged WHERE barcode IS NOT NULL AND barcode <> ''
GROUP BY barcode HAVING count(*) > 1
"""

LOCATION_LABEL_FOLD_SQL = f"""
WITH {_DATA_LINES},
locs AS (SELECT upper(trim(v[6], ' ')) AS location FROM lines WHERE ok)
SELECT location,
       replace(replace(replace(replace(location,
         'LOCAL HISTORY (JUVENILE)', 'LOCAL HISTORY'), 'PERIODICALS (TEEN)', 'PERIODICALS'),
         'BIOGRAPHIES (TEEN)', 'BIOGRAPHIES'), 'FILMS (CHILDREN)', 'FILMS (DISC)') AS folded,
       count(*) AS n_lines
FROM locs GROUP BY location
"""

BARCODE_COLLISIONS_SQL = f"""
WITH {_DATA_LINES},
staged AS (
  SELECT file_name, line_no, CAST(p[2] AS BIGINT) AS hseq, trim(v[5], ' ') AS barcode
  FROM lines WHERE ok
)
SELECT s.file_name, s.line_no, s.hseq, s.barcode, c.id AS copy_id, c.circ_lib
FROM staged s JOIN copies c ON c.barcode = s.barcode AND NOT c.deleted
WHERE s.barcode IS NOT NULL AND s.barcode <> ''
"""

ORPHAN_HOLDINGS_SQL = f"""
WITH {_DATA_LINES},
m AS (SELECT DISTINCT lead, sub FROM merges),
l AS (
  SELECT file_name, line_no, CAST(p[2] AS BIGINT) AS hseq, CAST(p[1] AS BIGINT) AS egid
  FROM lines WHERE ok
),
r AS (SELECT l.file_name, l.line_no, l.hseq, coalesce(m.lead, l.egid) AS egid FROM l LEFT JOIN m ON l.egid = m.sub)
SELECT file_name, line_no, hseq, egid,
       CASE WHEN egid = -1 THEN 'no_bib' ELSE 'unknown_bib' END AS reason
FROM r WHERE egid = -1 OR egid NOT IN (SELECT id FROM bibs)
"""

RETIRE_MERGED_BIBS_SQL = """
SELECT id, deleted AS was_deleted, deleted OR id IN (SELECT sub FROM merges) AS deleted
FROM bibs
"""

# Screening of well-formed and malformed data lines, as the items job does it:
# trimmed values, parsed price and date, and the first reason to set a line aside.
_SCREENED = r"""
fields AS (
  SELECT file_name, line_no, ok,
         CASE WHEN ok THEN CAST(p[1] AS BIGINT) END AS egid,
         CASE WHEN ok THEN CAST(p[2] AS BIGINT) END AS hseq,
         CASE WHEN ok THEN v[3] END AS l_price,
         CASE WHEN ok THEN v[4] END AS l_call_num,
         CASE WHEN ok THEN v[5] END AS l_barcode,
         CASE WHEN ok THEN v[6] END AS l_location,
         CASE WHEN ok THEN v[7] END AS l_create_date
  FROM lines
),
cleaned AS (
  SELECT *,
         trim(l_barcode, ' ') AS barcode,
         trim(l_location, ' ') AS location,
         trim(l_call_num, ' ') AS call_num,
         nullif(replace(replace(trim(l_price, ' '), ',', ''), 'p$', ''), '') AS price_text
  FROM fields
),
priced AS (
  SELECT *,
         CASE WHEN regexp_full_match(price_text, '[+-]?[0-9]+(\.[0-9]+)?')
              AND abs(round(TRY_CAST(price_text AS DECIMAL(38,18)), 2)) < 1000000
              THEN CAST(round(TRY_CAST(price_text AS DECIMAL(38,18)), 2) AS DECIMAL(8,2)) END AS price,
         CASE
           WHEN regexp_full_match(l_create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(l_create_date AS DATE)
           WHEN regexp_full_match(l_create_date, '[0-9]{8}')
             THEN TRY_CAST(substr(l_create_date, 1, 4) || '-' || substr(l_create_date, 5, 2) || '-'
                           || substr(l_create_date, 7, 2) AS DATE)
           WHEN regexp_full_match(l_create_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN TRY_CAST(split_part(l_create_date, '/', 3) || '-' || lpad(split_part(l_create_date, '/', 1), 2, '0')
                           || '-' || lpad(split_part(l_create_date, '/', 2), 2, '0') AS DATE)
         END AS create_date
  FROM cleaned
),
screened AS (
  SELECT *,
         CASE
           WHEN NOT ok THEN 'malformed'
           WHEN barcode = '' THEN 'blank_barcode'
           WHEN price_text IS NOT NULL AND price IS NULL THEN 'bad_price'
           WHEN location IN ('Staff only', 'Withdrawn Pending', 'Lost Items', 'Bindery', 'Cassette Kits')
             THEN 'excluded_location'
           WHEN l_create_date IS NOT NULL AND create_date IS NULL THEN 'bad_date'
         END AS reason
  FROM priced
),
staged AS (SELECT * FROM screened WHERE reason IS NULL),
repeated AS (
  SELECT barcode, count(*) AS n FROM staged WHERE barcode IS NOT NULL GROUP BY barcode HAVING count(*) > 1
),
published AS (
  SELECT s.* FROM staged s WHERE s.barcode IS NULL OR s.barcode NOT IN (SELECT barcode FROM repeated)
)"""

_SCREENING = f"{_DATA_LINES},{_SCREENED}"

ITEM_REJECTS_SQL = f"""
WITH {_SCREENING}
SELECT file_name, line_no, hseq, barcode, reason FROM screened WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, hseq, barcode, 'duplicate_barcode'
FROM staged WHERE barcode IN (SELECT barcode FROM repeated)
"""

ITEM_DUPLICATE_AUDIT_SQL = f"""
WITH {_SCREENING}
SELECT s.file_name, s.line_no, s.hseq, s.egid, s.barcode, s.location, r.n
FROM staged s JOIN repeated r ON s.barcode = r.barcode
"""

MIGRATE_ITEMS_SQL = f"""
WITH {_SCREENING},
m AS (SELECT DISTINCT lead, sub FROM merges),
mapped AS (
  SELECT p.*, lm.l_shelf AS shelf, lm.l_circ_mod AS map_circ_mod
  FROM published p LEFT JOIN location_map lm ON upper(lm.l_location) = upper(p.location)
),
remapped AS (
  SELECT mp.*, coalesce(m.lead, mp.egid) AS new_egid FROM mapped mp LEFT JOIN m ON mp.egid = m.sub
)
SELECT r.hseq, r.barcode, r.new_egid AS egid, r.price, r.create_date,
       CASE WHEN r.create_date > DATE '2012-02-29' THEN 2 END AS age_protect,
       r.shelf,
       coalesce(cm.code, r.map_circ_mod) AS circ_modifier,
       CASE WHEN r.new_egid <> -1 AND r.new_egid IN (SELECT id FROM bibs) THEN r.call_num END AS call_label
FROM remapped r LEFT JOIN circ_modifiers cm ON upper(cm.code) = upper(r.map_circ_mod)
"""

ITEM_LOCATIONS_SQL = f"""
WITH {_SCREENING}
SELECT lm.l_shelf AS name, 105 AS owning_lib, count(*) AS n_items
FROM screened s JOIN location_map lm ON upper(lm.l_location) = upper(s.location)
WHERE (s.reason IS NULL OR s.reason = 'bad_date') AND lm.l_shelf IS NOT NULL
GROUP BY lm.l_shelf
"""

ITEM_CALL_NUMBERS_SQL = f"""
WITH {_SCREENING},
m AS (SELECT DISTINCT lead, sub FROM merges),
remapped AS (SELECT p.call_num, coalesce(m.lead, p.egid) AS egid FROM published p LEFT JOIN m ON p.egid = m.sub),
keys AS (
  SELECT DISTINCT call_num AS label, egid AS record FROM remapped
  WHERE egid <> -1 AND egid IN (SELECT id FROM bibs)
)
SELECT (SELECT max(call_number) FROM copies) + row_number() OVER (ORDER BY label NULLS LAST, record) AS id,
       label, record, 105 AS owning_lib, 1 AS creator, 1 AS editor
FROM keys
"""

ORPHAN_CALL_NUMBERS_SQL = f"""
WITH {_SCREENING},
m AS (SELECT DISTINCT lead, sub FROM merges),
remapped AS (SELECT p.call_num, coalesce(m.lead, p.egid) AS egid FROM published p LEFT JOIN m ON p.egid = m.sub),
keys AS (
  SELECT DISTINCT call_num AS label, egid AS record FROM remapped
  WHERE egid <> -1 AND egid IN (SELECT id FROM bibs)
),
numbered AS (
  SELECT (SELECT max(call_number) FROM copies) + row_number() OVER (ORDER BY label NULLS LAST, record) AS id,
         label, record FROM keys
)
SELECT id, label, record FROM numbered WHERE label IS NULL
"""

STAGE_ITEMS_SQL = f"""
WITH {_DATA_LINES},
ranked AS (
  SELECT *, (SELECT max(id) FROM copies WHERE circ_lib IS NULL OR circ_lib <> 105)
            + row_number() OVER (ORDER BY file_name, line_no) AS id
  FROM lines
)
SELECT id, CAST(p[1] AS BIGINT) AS egid, CAST(p[2] AS BIGINT) AS hseq,
       v[3] AS l_price, v[4] AS l_call_num, v[5] AS l_barcode, v[6] AS l_location, v[7] AS l_create_date,
       CAST(NULL AS INTEGER) AS circ_lib, CAST(NULL AS DECIMAL(8,2)) AS price, CAST(NULL AS VARCHAR) AS barcode,
       0 AS status, CAST(1 AS BIGINT) AS location,
       TIMESTAMP '2012-09-01 00:00:00' AS create_date, TIMESTAMP '2012-09-01 00:00:00' AS edit_date,
       true AS circulate, true AS holdable, true AS opac_visible,
       false AS deposit, false AS ref, false AS deleted, false AS floating,
       CAST(0 AS DECIMAL(8,2)) AS deposit_amount
FROM ranked WHERE ok
"""

HOLDINGS_PRICE_PARSE_SQL = f"""
WITH {_DATA_LINES},
seven AS (SELECT file_name, line_no, v[3] AS raw FROM lines WHERE len(p) = 7),
t AS (SELECT *, nullif(replace(replace(trim(raw, ' '), ',', ''), 'p$', ''), '') AS txt FROM seven),
pr AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\\.[0-9]+)?')
                  AND abs(round(TRY_CAST(txt AS DECIMAL(38,18)), 2)) < 1000000
                 THEN CAST(round(TRY_CAST(txt AS DECIMAL(38,18)), 2) AS DECIMAL(8,2)) END AS price
  FROM t
)
SELECT file_name, line_no, raw, price, (txt IS NOT NULL AND price IS NULL) AS bad FROM pr
"""

HOLDINGS_DATE_PARSE_SQL = f"""
WITH {_SCREENING}
SELECT file_name, line_no, l_create_date AS raw, create_date,
       (l_create_date IS NOT NULL AND create_date IS NULL) AS bad,
       CASE WHEN create_date > DATE '2012-02-29' THEN 2 END AS age_protect
FROM screened WHERE ok
"""

LOCATION_MAPPING_AUDIT_SQL = f"""
WITH {_DATA_LINES},
locs AS (SELECT trim(v[6], ' ') AS location FROM lines WHERE ok),
counted AS (SELECT location, count(*) AS n_lines FROM locs GROUP BY location),
flagged AS (
  SELECT *, coalesce(location IN ('Staff only', 'Withdrawn Pending', 'Lost Items', 'Bindery', 'Cassette Kits'),
                     false) AS excluded
  FROM counted
)
SELECT f.location, f.n_lines, f.excluded,
       (NOT f.excluded AND lm.l_location IS NOT NULL) AS mapped,
       CASE WHEN NOT f.excluded THEN lm.l_circ_mod END AS circ_mod,
       CASE WHEN NOT f.excluded THEN lm.l_shelf END AS shelf
FROM flagged f LEFT JOIN location_map lm ON upper(lm.l_location) = upper(f.location)
"""

REMAP_MERGED_HOLDINGS_SQL = f"""
WITH {_DATA_LINES},
m AS (SELECT DISTINCT lead, sub FROM merges),
l AS (SELECT file_name, line_no, CAST(p[2] AS BIGINT) AS hseq, CAST(p[1] AS BIGINT) AS old_egid FROM lines WHERE ok)
SELECT l.file_name, l.line_no, l.hseq, l.old_egid, coalesce(m.lead, l.old_egid) AS egid, m.sub IS NOT NULL AS remapped
FROM l LEFT JOIN m ON l.old_egid = m.sub
"""

NO_BARCODE_ITEMS_EXPORT_SQL = f"""
WITH {_DATA_LINES}
SELECT CAST(p[1] AS BIGINT) AS egid, CAST(p[2] AS BIGINT) AS hseq,
       trim(v[3], ' ') AS l_price, trim(v[4], ' ') AS l_call_num, trim(v[5], ' ') AS l_barcode,
       trim(v[6], ' ') AS l_location, v[7] AS l_create_date
FROM lines WHERE ok AND trim(v[5], ' ') = ''
"""

CIRC_MODIFIER_CANONICAL_SQL = """
WITH mods AS (SELECT DISTINCT l_circ_mod AS modifier FROM location_map WHERE l_circ_mod IS NOT NULL)
SELECT m.modifier, coalesce(c.code, m.modifier) AS code, c.code IS NOT NULL AS matched
FROM mods m LEFT JOIN circ_modifiers c ON upper(c.code) = upper(m.modifier)
"""

LOCATION_MAP_CHECK_SQL = """
SELECT upper(l_location) AS key, count(*) AS n, list_sort(list_distinct(list(l_location))) AS spellings
FROM location_map WHERE l_location IS NOT NULL
GROUP BY upper(l_location) HAVING count(*) > 1
"""

LOOKUP_UNIQUENESS_AUDIT_SQL = """
SELECT 'location_map' AS lookup, upper(l_location) AS key, count(*) AS n FROM location_map
WHERE l_location IS NOT NULL GROUP BY upper(l_location) HAVING count(*) > 1
UNION ALL
SELECT 'profile_map', old, count(*) FROM profile_map WHERE old IS NOT NULL GROUP BY old HAVING count(*) > 1
UNION ALL
SELECT 'profiles', name, count(*) FROM profiles WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'circ_modifiers', upper(code), count(*) FROM circ_modifiers WHERE code IS NOT NULL
GROUP BY upper(code) HAVING count(*) > 1
"""

MERGE_CHAIN_AUDIT_SQL = """
WITH pairs AS (SELECT DISTINCT lead, sub FROM merges)
SELECT 'chain' AS kind, a.lead, a.sub, b.lead AS other FROM pairs a JOIN pairs b ON a.lead = b.sub
UNION ALL
SELECT 'conflict', lead, sub, CAST(NULL AS BIGINT) FROM pairs
WHERE sub IN (SELECT sub FROM pairs GROUP BY sub HAVING count(*) > 1)
UNION ALL
SELECT 'self', lead, sub, CAST(NULL AS BIGINT) FROM pairs WHERE lead = sub
"""

USED_CONTROL_NUMBERS_SQL = """
SELECT id, regexp_replace(tcn_value, '^\\s+', '') AS tcn FROM bibs WHERE NOT deleted
"""
