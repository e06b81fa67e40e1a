"""DuckDB SQL equivalents of the ``roll`` plans."""

from seatwright.plans.counting_sql import percent_sql
from seatwright.plans.sheets_sql import KNOWN_DISTRICT_PREDICATE, number

CHANGES_CTE = f"""electorates AS (
    SELECT election_id, district_id, sum({number("voters")})::BIGINT AS electorate
    FROM result_sheets WHERE {KNOWN_DISTRICT_PREDICATE} GROUP BY ALL HAVING electorate IS NOT NULL),
changes AS (
    SELECT *, greatest(electorate - previous_electorate, 0) AS to_add,
           greatest(previous_electorate - electorate, 0) AS to_retire
    FROM (SELECT *, coalesce((SELECT arg_max(o.electorate, o.election_id) FROM electorates o
                              WHERE o.district_id = e.district_id
                                AND o.election_id < e.election_id), 0) AS previous_electorate
          FROM electorates e))"""

RETIRED_CTE = f"""{CHANGES_CTE},
retired AS (
    SELECT voter_id, district_id, old_last_election, max(election_id) - 1 AS last_election
    FROM (SELECT voter_id, district_id, last_election AS old_last_election, election_id
          FROM voters JOIN changes USING (district_id)
          WHERE first_election < election_id AND last_voted < election_id
          QUALIFY row_number() OVER (PARTITION BY district_id, election_id
                                     ORDER BY voter_id) <= to_retire)
    GROUP BY ALL)"""

ENROLLED_CTE = f"""enrolled AS (
    SELECT voter_id, person.first_name, person.last_name, person.birth_date, person.address,
           person.gender, district_id, election_id AS first_election
    FROM desk_requests ANTI JOIN voters USING (voter_id)
    WHERE request_type = 'enroll' AND {KNOWN_DISTRICT_PREDICATE} AND voter_id IS NOT NULL
      AND person.first_name IS NOT NULL AND person.last_name IS NOT NULL
      AND person.birth_date IS NOT NULL AND person.address IS NOT NULL
      AND person.gender IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY ts, request_id) = 1)"""

CHECKINS_CTE = """asked AS (
    SELECT DISTINCT request_id, ts, r.election_id, r.voter_id, v.district_id, v.last_voted, CASE
        WHEN e.election_id IS NULL THEN 'unknown_election'
        WHEN v.voter_id IS NULL THEN 'unknown_voter'
        WHEN first_election > r.election_id OR last_election <= r.election_id THEN 'not_eligible'
        WHEN last_voted >= r.election_id THEN 'already_voted' END AS fault
    FROM desk_requests r
    LEFT JOIN elections e ON e.election_id = r.election_id
    LEFT JOIN voters v ON v.voter_id = r.voter_id
    WHERE request_type = 'checkin'),
admissible AS (SELECT * FROM asked WHERE fault IS NULL),
verdicts AS (
    SELECT request_id, election_id, voter_id, district_id, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN EXISTS (SELECT 1 FROM admissible o
                     WHERE o.voter_id = a.voter_id AND o.election_id >= a.election_id
                       AND (o.ts, o.request_id) < (a.ts, a.request_id)) THEN 'already_voted'
        ELSE 'admitted' END AS status
    FROM asked a)"""

ELECTORATE_CHANGES_SQL = f"WITH {CHANGES_CTE} SELECT * FROM changes"

ROLL_DISCREPANCIES_SQL = f"""
WITH {CHANGES_CTE}
SELECT *, electorate - eligible AS missing_voters FROM (
    SELECT election_id, district_id, electorate,
           (SELECT count(*) FROM voters v
            WHERE v.district_id = e.district_id AND first_election <= election_id
              AND coalesce(last_election >= election_id, true)) AS eligible
    FROM electorates e)
WHERE electorate <> eligible"""

DUPLICATE_VOTERS_SQL = """
SELECT first_name, last_name, birth_date, address, count(*) AS entries,
       count(*) - count(last_election) AS open_entries,
       min(voter_id) AS lowest_voter_id, max(voter_id) AS highest_voter_id
FROM voters GROUP BY ALL HAVING lowest_voter_id < highest_voter_id"""

DUPLICATE_VOTER_ENTRIES_SQL = """
SELECT voter_id, min(voter_id) OVER person AS lowest_voter_id, district_id, first_election,
       last_election
FROM voters WINDOW person AS (PARTITION BY first_name, last_name, birth_date, address)
QUALIFY count(*) OVER person > 1"""

ENROLL_VOTERS_SQL = f"WITH {ENROLLED_CTE} SELECT * FROM enrolled"

RETIRE_VOTERS_SQL = f"WITH {RETIRED_CTE} SELECT * FROM retired"

MAINTAIN_VOTER_ROLL_SQL = f"""
WITH {RETIRED_CTE}, {ENROLLED_CTE}
SELECT v.* REPLACE (coalesce(r.last_election, v.last_election) AS last_election),
       CASE WHEN r.voter_id IS NULL THEN 'kept' ELSE 'retired' END AS change_type
FROM voters v LEFT JOIN retired r ON r.voter_id = v.voter_id
UNION ALL
SELECT *, NULL, NULL, 'enrolled' FROM enrolled"""

VERIFY_VOTERS_SQL = f"WITH {CHECKINS_CTE} SELECT * FROM verdicts"

MARK_VOTED_SQL = f"""
WITH {CHECKINS_CTE}
SELECT voter_id, district_id, first_election, last_election,
       coalesce(latest, last_voted) AS last_voted, latest IS NOT NULL AS was_updated
FROM voters
LEFT JOIN (SELECT voter_id, max(election_id) AS latest FROM admissible GROUP BY ALL)
    USING (voter_id)"""

ATTENDANCE_SQL = f"""
WITH {CHECKINS_CTE},
attended AS (
    SELECT last_voted AS election_id, voter_id, district_id, 'roll' AS source
    FROM voters WHERE last_voted IS NOT NULL
    UNION ALL
    SELECT election_id, voter_id, district_id, 'checkin' FROM verdicts WHERE status = 'admitted')
SELECT *, max(election_id) OVER (PARTITION BY voter_id) AS last_voted FROM attended"""

PLACEHOLDER_ROLL_SQL = f"""
WITH {CHANGES_CTE},
steps AS (
    SELECT * FROM changes JOIN (
        SELECT election_id, district_id, coalesce(sum({number("voted")}), 0) AS ballots
        FROM result_sheets WHERE {number("voters")} IS NOT NULL GROUP BY ALL)
    USING (election_id, district_id)),
joined AS (
    SELECT *, row_number() OVER in_district AS voter_no,
           to_add > ballots AND n <= ballots AS marked,
           count(*) FILTER (to_add > ballots AND n <= ballots) OVER in_district AS marked_no
    FROM (SELECT *, unnest(generate_series(1, to_add)) AS n FROM steps)
    WINDOW in_district AS (PARTITION BY district_id ORDER BY election_id, n))
SELECT row_number() OVER (ORDER BY v.district_id, voter_no) AS voter_id, v.district_id, voter_no,
       'FN' AS first_name, 'LN' AS last_name, DATE '1900-01-01' AS birth_date, 'AD' AS address,
       '?' AS gender, v.election_id AS first_election,
       max(s.election_id - 1) FILTER (marked_no <= s.to_retire) AS last_election,
       max(s.election_id) FILTER (s.election_id = v.election_id OR (
           s.to_add BETWEEN 1 AND s.ballots AND marked_no <= s.ballots)) AS last_voted
FROM joined v LEFT JOIN steps s
  ON s.district_id = CASE WHEN marked THEN v.district_id END AND s.election_id >= v.election_id
GROUP BY v.district_id, voter_no, v.election_id"""

ANONYMOUS_TURNOUT_SQL = f"""
WITH people AS (
    SELECT election_id, state_id, district_id, gender, last_voted,
           (floor(year(birth_date) / 10) * 10)::INT AS birth_decade
    FROM voters LEFT JOIN districts USING (district_id),
         (SELECT max(election_id) AS election_id FROM elections
          WHERE election_id IN (SELECT last_voted FROM voters))
    WHERE first_election <= election_id AND coalesce(last_election >= election_id, true)),
by_district AS (
    SELECT *, state_id IS NOT NULL
              AND count(*) OVER (PARTITION BY district_id, gender, birth_decade) >= 10 AS d
    FROM people),
by_state AS (
    SELECT *, state_id IS NOT NULL
              AND count(*) OVER (PARTITION BY d, state_id, gender, birth_decade) >= 10 AS s
    FROM by_district),
by_nation AS (
    SELECT *, count(*) OVER (PARTITION BY s, gender, birth_decade) >= 10 AS n FROM by_state)
SELECT *, {percent_sql("voted", "eligible")} AS turnout FROM (
    SELECT election_id,
           CASE WHEN d THEN 'district' WHEN s THEN 'state' WHEN n THEN 'nation' ELSE 'rest' END
               AS group_level,
           if(s, state_id, NULL) AS state_id, if(d, district_id, NULL) AS district_id,
           if(n, gender, NULL) AS gender, if(n, birth_decade, NULL) AS birth_decade,
           count(*) AS eligible, count(*) FILTER (last_voted = election_id) AS voted
    FROM by_nation GROUP BY ALL)
WHERE eligible >= 10"""
