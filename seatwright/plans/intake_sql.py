"""DuckDB SQL equivalents of the ``intake`` plans."""

from seatwright.plans.counting_sql import SINGLE_VOTES_CTE
from seatwright.plans.roll_sql import CHECKINS_CTE
from seatwright.plans.seats_sql import build_allocation_ctes
from seatwright.plans.sheets_sql import KNOWN_DISTRICT_PREDICATE

BALLOTS_CTE = """issued AS (
    SELECT rtrim(token, ' ') AS text, election_id, district_id FROM tokens
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY election_id, district_id) = 1),
sent AS (
    SELECT DISTINCT submission_id, ts, text, election_id, district_id, candidate_id, party_id,
           first_invalid IS TRUE AS first_invalid, second_invalid IS TRUE AS second_invalid
    FROM submissions LEFT JOIN issued ON text = rtrim(token, ' ')),
checked AS (
    SELECT *, CASE
        WHEN text IS NULL THEN 'unknown_token'
        WHEN NOT first_invalid AND NOT EXISTS (
            SELECT 1 FROM nominations n WHERE n.election_id = s.election_id
            AND n.district_id = s.district_id AND n.candidate_id = s.candidate_id)
            THEN 'bad_candidate'
        WHEN NOT second_invalid AND NOT EXISTS (
            SELECT 1 FROM nominations n JOIN districts d ON d.state_id = n.list_state_id
            WHERE n.election_id = s.election_id AND d.district_id = s.district_id
            AND n.party_id = s.party_id) THEN 'bad_party' END AS fault
    FROM sent s),
accepted AS (
    SELECT * FROM checked WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY ts, submission_id) = 1),
new_votes AS (
    SELECT 'first' AS kind, election_id, district_id, candidate_id AS choice_id,
           first_invalid AS is_invalid FROM accepted
    UNION ALL
    SELECT 'second', election_id, district_id, party_id, second_invalid FROM accepted)"""

MERGED_CTE = f"""{SINGLE_VOTES_CTE}, {BALLOTS_CTE},
merged AS (
    SELECT election_id, district_id, kind, choice_id, is_invalid, count(vote_id) AS stored_votes,
           count(*) - count(vote_id) AS new_votes, count(*) AS votes
    FROM (SELECT * FROM single_votes UNION ALL BY NAME SELECT * FROM new_votes) GROUP BY ALL)"""

BALLOT_PAPERS_SQL = """
SELECT election_id, district_id, election_date, district_name,
       coalesce((SELECT list({'candidate_id': candidate_id,
                              'label': last_name || ', ' || first_name,
                              'party_name': coalesce(party_name, '')} ORDER BY candidate_id)
                 FROM nominations n LEFT JOIN parties USING (party_id)
                 WHERE n.election_id = e.election_id AND n.district_id = d.district_id),
                []) AS candidates,
       coalesce((SELECT list(struct_pack(party_id, party_name) ORDER BY party_id) FROM parties
                 WHERE party_id IN (SELECT party_id FROM nominations n
                                    WHERE n.election_id = e.election_id
                                      AND n.list_state_id = d.state_id)), []) AS parties
FROM elections e, districts d"""

# Excludes the ``token`` column, which is randomly generated.
TOKEN_SLOTS_SQL = f"""
SELECT request_id, unnest(generate_series(1, token_count))::INT AS token_no, election_id,
       district_id
FROM (SELECT DISTINCT * FROM desk_requests)
WHERE request_type = 'tokens' AND token_count > 0 AND {KNOWN_DISTRICT_PREDICATE}"""

VALIDATE_SUBMISSIONS_SQL = f"""
WITH {BALLOTS_CTE}
SELECT submission_id, election_id, district_id,
       CASE WHEN submission_id IN (SELECT submission_id FROM accepted) THEN 'accepted'
            ELSE coalesce(fault, 'token_spent') END AS status
FROM checked"""

CAST_VOTES_SQL = f"WITH {BALLOTS_CTE} SELECT * FROM new_votes"

MERGE_LIVE_VOTES_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged"

UNSPENT_TOKENS_SQL = f"""
WITH {BALLOTS_CTE}
SELECT DISTINCT rtrim(t.token, ' ') AS token, election_id, district_id
FROM tokens t WHERE rtrim(t.token, ' ') NOT IN (SELECT text FROM accepted)"""

RECONCILE_INTAKE_SQL = f"""
WITH {BALLOTS_CTE}, {CHECKINS_CTE}
SELECT election_id, district_id, coalesce(t.n, 0) AS tokens_issued, coalesce(b.n, 0) AS ballots,
       coalesce(a.n, 0) AS admitted, tokens_issued - ballots AS tokens_left,
       greatest(ballots - admitted, 0) AS excess_ballots
FROM (SELECT election_id, district_id, count(*) AS n FROM issued GROUP BY ALL) t
LEFT JOIN (SELECT election_id, district_id, count(*) AS n FROM accepted GROUP BY ALL) b
    USING (election_id, district_id)
FULL JOIN (SELECT election_id, district_id, count(*) AS n FROM verdicts
           WHERE status = 'admitted' GROUP BY ALL) a USING (election_id, district_id)"""


def _outcome_sql(votes_column: str) -> str:
    return f"""(
    WITH counts AS (SELECT * REPLACE ({votes_column} AS votes) FROM merged WHERE {votes_column} > 0),
    {build_allocation_ctes()}
    SELECT election_id, party_id, n.votes, seats
    FROM nationwide n LEFT JOIN allocated USING (election_id, party_id))"""


ELECTION_NIGHT_SEATS_SQL = f"""
WITH {MERGED_CTE}
SELECT election_id, party_id, coalesce(b.votes, 0) AS votes_before, a.votes AS votes_after,
       coalesce(b.seats, 0) AS seats_before, coalesce(a.seats, 0) AS seats_after,
       seats_after - seats_before AS seat_change
FROM {_outcome_sql("votes")} a LEFT JOIN {_outcome_sql("stored_votes")} b USING (election_id, party_id)
WHERE a.seats IS NOT NULL OR b.seats IS NOT NULL"""
