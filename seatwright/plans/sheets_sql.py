"""DuckDB SQL equivalents of the ``sheets`` plans."""

from seatwright.plans.counting_sql import ELIGIBLE_CTE, SINGLE_VOTES_CTE
from seatwright.plans.seats_sql import build_allocation_ctes


def number(expr: str) -> str:
    """Build SQL that casts 1-9 digits, optionally space-padded, to BIGINT, or else yields null."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,9}} *') THEN {expr}::BIGINT END"


KNOWN_DISTRICT_PREDICATE = """election_id IN (SELECT election_id FROM elections)
    AND district_id IN (SELECT district_id FROM districts)"""

CELLS_CTE = f"""cells AS (
    SELECT *, {number("text")} AS n, name[:-4] AS prefix,
           CASE name[-3:] WHEN '_s1' THEN 'first' WHEN '_s2' THEN 'second' END AS kind
    FROM (UNPIVOT result_sheets ON COLUMNS('^(voters|voted|.*_s[12])$') INTO NAME name VALUE text))
"""

MATCHES_CTES = f"""{CELLS_CTE},
usable AS (SELECT * FROM cells WHERE n IS NOT NULL AND kind IS NOT NULL AND {KNOWN_DISTRICT_PREDICATE}),
party_cells AS (
    SELECT *, (SELECT min(party_id) FROM parties WHERE lower(party_name) = prefix) AS party_id
    FROM usable WHERE prefix NOT IN ('invalid', 'valid', 'others')),
matches AS (
    SELECT *, CASE kind WHEN 'second' THEN party_id ELSE (
                  SELECT min(candidate_id) FROM nominations n WHERE n.party_id = c.party_id
                  AND n.election_id = c.election_id AND n.district_id = c.district_id) END AS id
    FROM party_cells c),
pooled AS (
    SELECT sheet_id, u.election_id, u.district_id, coalesce(candidate_id, 0) AS candidate_id,
           (n + count(*) OVER (PARTITION BY sheet_id)
              - row_number() OVER (PARTITION BY sheet_id ORDER BY candidate_id))
           // count(*) OVER (PARTITION BY sheet_id) AS votes
    FROM usable u LEFT JOIN nominations i
      ON i.election_id = u.election_id AND i.district_id = u.district_id AND i.party_id IS NULL
    WHERE name = 'others_s1')"""

SHEET_COUNTS_CTES = f"""{MATCHES_CTES},
counts AS (
    SELECT election_id, district_id, kind, choice_id, is_invalid, sum(n)::BIGINT AS votes
    FROM (SELECT election_id, district_id, kind, coalesce(id, 0) AS choice_id,
                 false AS is_invalid, n FROM matches
          UNION ALL
          SELECT election_id, district_id, kind, 0, true, n FROM usable WHERE prefix = 'invalid'
          UNION ALL
          SELECT election_id, district_id, 'first', candidate_id, false, votes FROM pooled)
    WHERE n > 0 GROUP BY ALL)"""

UNPIVOT_RESULTS_SQL = f"""
WITH {CELLS_CTE}
SELECT sheet_id, election_id, district_id, kind, nullif(prefix, 'invalid') AS party_key,
       prefix = 'invalid' AS is_invalid, n AS votes
FROM cells WHERE n IS NOT NULL AND kind IS NOT NULL AND prefix NOT IN ('valid', 'others')"""

AUDIT_RESULT_SHEETS_SQL = f"""
WITH {CELLS_CTE},
malformed AS (
    SELECT sheet_id, count(*) AS amount FROM cells
    WHERE n IS NULL AND NOT regexp_full_match(text, ' *') GROUP BY ALL),
terms AS (
    SELECT sheet_id, 'over_turnout' AS problem, CASE name WHEN 'voted' THEN n ELSE -n END AS term
    FROM cells WHERE kind IS NULL
    UNION ALL
    SELECT sheet_id, unnest(['first_total', 'second_total']), -n FROM cells WHERE name = 'voted'
    UNION ALL
    SELECT sheet_id, kind || '_total', n FROM cells
    WHERE kind IS NOT NULL AND prefix IN ('valid', 'invalid')
    UNION ALL
    SELECT sheet_id, kind || '_sum', CASE prefix WHEN 'valid' THEN -n ELSE n END FROM cells
    WHERE kind IS NOT NULL AND prefix <> 'invalid'),
problems AS (
    SELECT sheet_id, problem, sum(term)::BIGINT AS amount
    FROM terms ANTI JOIN malformed USING (sheet_id) GROUP BY ALL
    HAVING sum(term) > 0 OR (sum(term) < 0 AND problem <> 'over_turnout')
    UNION ALL
    SELECT sheet_id, 'malformed_cells', amount FROM malformed
    UNION ALL
    SELECT sheet_id, 'unknown_place', 1 FROM result_sheets WHERE ({KNOWN_DISTRICT_PREDICATE}) IS NOT TRUE)
SELECT sheet_id, election_id, district_id, problem, amount
FROM problems JOIN result_sheets USING (sheet_id)"""

RESOLVE_RESULT_COUNTS_SQL = f"""
WITH {MATCHES_CTES}
SELECT election_id, district_id, kind, prefix AS party_key, coalesce(id, 0) AS choice_id,
       id IS NOT NULL AS is_matched, sum(n)::BIGINT AS votes
FROM matches GROUP BY ALL"""

SPLIT_OTHER_VOTES_SQL = f"WITH {MATCHES_CTES} SELECT * FROM pooled WHERE votes > 0"

EXPAND_VOTES_SQL = f"""
WITH {SHEET_COUNTS_CTES}
SELECT * EXCLUDE (votes), unnest(generate_series(1, votes)) AS vote_no FROM counts"""

SEATS_FROM_RESULT_SHEETS_SQL = (
    f"WITH {SHEET_COUNTS_CTES}, {build_allocation_ctes()} SELECT * FROM allocated"
)

EXPORTED_CELLS_SQL = f"""
WITH {SINGLE_VOTES_CTE}, {ELIGIBLE_CTE},
named AS (
    SELECT party_id, lower(party_name) AS prefix FROM parties
    WHERE party_id <> 0 AND prefix NOT IN ('valid', 'invalid', 'others')),
headings AS (
    SELECT prefix || unnest(['_s1', '_s2']) AS column_name
    FROM (SELECT prefix FROM named UNION SELECT unnest(['valid', 'invalid', 'others']))
    UNION ALL SELECT unnest(['voters', 'voted'])),
standing AS (
    SELECT election_id, district_id, candidate_id AS choice_id,
           first(party_id ORDER BY nomination_id) AS nominated_by
    FROM nominations GROUP BY ALL),
filed AS (
    SELECT election_id, district_id, is_invalid, coalesce(prefix, 'others') AS prefix,
           if(kind = 'first', '_s1', '_s2') AS suffix
    FROM single_votes LEFT JOIN standing USING (election_id, district_id, choice_id)
    LEFT JOIN named ON party_id = if(kind = 'first', nominated_by, choice_id)),
figures AS (
    SELECT election_id, district_id, prefix || suffix AS column_name, count(*) AS n
    FROM filed WHERE NOT is_invalid GROUP BY ALL
    UNION ALL
    SELECT election_id, district_id, if(is_invalid, 'invalid', 'valid') || suffix, count(*)
    FROM filed GROUP BY ALL
    UNION ALL
    SELECT election_id, district_id, 'voted',
           greatest(count(*) FILTER (suffix = '_s1'), count(*) FILTER (suffix = '_s2'))
    FROM filed GROUP BY ALL
    UNION ALL
    SELECT election_id, district_id, 'voters', eligible FROM entitled),
exported AS (
    SELECT election_id, district_id, column_name, coalesce(n, 0) AS total
    FROM (FROM elections, districts, headings)
    LEFT JOIN figures USING (election_id, district_id, column_name)
    WHERE election_id IN (SELECT election_id FROM single_votes))
SELECT e.*, p.total AS previous_total
FROM exported e LEFT JOIN exported p ON p.election_id = e.election_id - 1
 AND p.district_id = e.district_id AND p.column_name = e.column_name"""
