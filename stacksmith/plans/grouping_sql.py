"""Reference SQL for the grouping queries, over views named like the tables.

Written for DuckDB; each statement states what the matching function in
``stacksmith.plans.grouping`` returns, and the tests compare the two.
"""

_CANDIDATES = """
cand AS (
  SELECT * FROM bibs
  WHERE NOT deleted AND fingerprint IS NOT NULL
    AND id NOT IN (SELECT source FROM metarecord_sources)
)"""

REFRESH_GROUPS_SQL = f"""
WITH {_CANDIDATES},
fresh AS (SELECT * FROM cand WHERE fingerprint NOT IN (SELECT fingerprint FROM metarecords)),
best AS (
  SELECT DISTINCT ON (fingerprint) fingerprint, id AS master_record
  FROM fresh ORDER BY fingerprint, quality DESC NULLS FIRST, id
)
SELECT (SELECT coalesce(max(id), 0) FROM metarecords)
       + row_number() OVER (ORDER BY fingerprint) AS id,
       fingerprint, master_record
FROM best
"""

REFRESH_GROUP_MEMBERS_SQL = f"""
WITH {_CANDIDATES},
fresh AS (SELECT * FROM cand WHERE fingerprint NOT IN (SELECT fingerprint FROM metarecords)),
best AS (
  SELECT DISTINCT ON (fingerprint) fingerprint, id AS master_record
  FROM fresh ORDER BY fingerprint, quality DESC NULLS FIRST, id
),
all_groups AS (
  SELECT id, fingerprint FROM metarecords
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM metarecords)
         + row_number() OVER (ORDER BY fingerprint), fingerprint FROM best
),
pairs AS (
  SELECT g.id AS metarecord, c.id AS source
  FROM cand c JOIN all_groups g ON c.fingerprint = g.fingerprint
)
SELECT (SELECT coalesce(max(id), 0) FROM metarecord_sources)
       + row_number() OVER (ORDER BY source, metarecord) AS id,
       metarecord, source
FROM pairs
"""

GROUP_MASTER_SUMMARY_SQL = f"""
WITH {_CANDIDATES},
fresh AS (SELECT * FROM cand WHERE fingerprint NOT IN (SELECT fingerprint FROM metarecords)),
best AS (
  SELECT DISTINCT ON (fingerprint) fingerprint, id AS master_record
  FROM fresh ORDER BY fingerprint, quality DESC NULLS FIRST, id
),
all_groups AS (
  SELECT id, fingerprint, master_record FROM metarecords
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM metarecords)
         + row_number() OVER (ORDER BY fingerprint), fingerprint, master_record FROM best
),
all_members AS (
  SELECT metarecord, source FROM metarecord_sources
  UNION ALL
  SELECT g.id, c.id FROM cand c JOIN all_groups g ON c.fingerprint = g.fingerprint
),
live AS (SELECT id FROM bibs WHERE NOT deleted)
SELECT g.id, g.fingerprint, g.master_record,
       (SELECT count(*) FROM all_members m WHERE m.metarecord = g.id) AS n_members,
       (SELECT count(*) FROM all_members m JOIN live l ON m.source = l.id
         WHERE m.metarecord = g.id) AS n_live,
       g.master_record IN (SELECT id FROM live) AS master_live
FROM all_groups g
"""

BEST_BIB_PER_FINGERPRINT_SQL = """
WITH live AS (SELECT * FROM bibs WHERE NOT deleted AND fingerprint IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fingerprint
                               ORDER BY quality DESC NULLS FIRST, id) AS rn
  FROM live
)
SELECT r.fingerprint, r.id AS best_id, r.quality AS best_quality,
       (SELECT count(*) FROM live l WHERE l.fingerprint = r.fingerprint) AS n_bibs,
       (SELECT count(*) FROM live l WHERE l.fingerprint = r.fingerprint
          AND l.quality IS NOT DISTINCT FROM r.quality) > 1 AS tied
FROM ranked r WHERE rn = 1
"""

UNMAPPED_BIBS_SQL = """
SELECT id, fingerprint, quality,
       CASE WHEN fingerprint IS NULL THEN 'no_fingerprint'
            WHEN fingerprint NOT IN (SELECT fingerprint FROM metarecords) THEN 'new_fingerprint'
            ELSE 'group_exists' END AS reason
FROM bibs
WHERE NOT deleted AND id NOT IN (SELECT source FROM metarecord_sources)
"""

UNGROUPED_FINGERPRINTS_SQL = f"""
WITH {_CANDIDATES}
SELECT fingerprint, count(*) AS n_bibs, count(*) FILTER (WHERE quality IS NULL) AS n_null_quality
FROM cand
WHERE fingerprint NOT IN (SELECT fingerprint FROM metarecords)
GROUP BY fingerprint
"""
