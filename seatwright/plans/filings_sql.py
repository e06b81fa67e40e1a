"""DuckDB SQL equivalents of the ``filings`` plans, excluding new ids, whose values are arbitrary."""

from seatwright.plans.sheets_sql import number

VALIDATED_LINES_CTE = f"""tidy AS (
    SELECT nullif(last_name, '') AS last_name, nullif(first_name, '') AS first_name,
           nullif(birth_year, '') AS birth_year, nullif(election_date, '') AS election_date,
           district_id, nullif(party_name, '') AS party_name, nullif(state_code, '') AS state_code,
           nullif(list_position, '') AS list_position
    FROM candidate_file),
placed AS (
    SELECT t.*, election_id, state_id FROM tidy t
    LEFT JOIN elections e ON strftime(e.election_date, '%Y-%m-%d') = t.election_date
    LEFT JOIN states s ON s.state_code = t.state_code),
checked AS (
    SELECT *, CASE
        WHEN first_name IS NULL OR last_name IS NULL THEN 'no_name'
        WHEN {number("birth_year")} IS NULL THEN 'bad_birth_year'
        WHEN election_id IS NULL THEN 'unknown_election'
        WHEN district_id IS NOT NULL AND district_id NOT IN (SELECT district_id FROM districts)
            THEN 'unknown_district'
        WHEN state_code IS NOT NULL AND state_id IS NULL THEN 'unknown_state'
        WHEN party_name IS NOT NULL AND state_code IS NOT NULL
            AND {number("list_position")} IS NULL THEN 'bad_position' END AS reason
    FROM placed)"""

CANDIDATE_FILE_REJECTS_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT * EXCLUDE (election_id, state_id), count(*) AS copies
FROM checked WHERE reason IS NOT NULL GROUP BY ALL"""

MERGED_PARTY_NAMES_SQL = """
SELECT party_name, is_minority, false AS is_new FROM parties
UNION
SELECT party_name, NULL, true FROM candidate_file ANTI JOIN parties USING (party_name)
WHERE party_name <> ''"""

FILED_PERSONS_SQL = f"""
SELECT first_name, last_name, birth_year,
       (SELECT min(candidate_id) FROM nominations n WHERE n.first_name = p.first_name
        AND n.last_name = p.last_name AND n.birth_year = p.birth_year) AS stored_id, line_count
FROM (SELECT first_name, last_name, {number("f.birth_year")}::INT AS birth_year,
             count(*) AS line_count
      FROM candidate_file f WHERE first_name <> '' AND last_name <> '' GROUP BY ALL) p
WHERE birth_year IS NOT NULL"""

FILED_LISTS_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT DISTINCT state_code, party_name, election_date, state_id, election_id,
       CASE WHEN state_id IS NULL THEN 'unknown_state'
            WHEN election_id IS NULL THEN 'unknown_election'
            WHEN party_name IS NULL THEN 'no_party' ELSE 'loaded' END AS status
FROM placed WHERE state_code IS NOT NULL"""
