"""DuckDB SQL equivalents of the ``maps`` plans."""

from seatwright.plans.districts_sql import RESULTS_CTE

_INTENSITY_BY_ELECTION = (
    "share / nullif(max(share) OVER (PARTITION BY election_id), 0) AS intensity"
)
_INTENSITY_BY_PARTY = "share / nullif(max(share) OVER (PARTITION BY election_id, party_id), 0) AS intensity"

MAP_FIRST_VOTE_LEADER_SQL = f"""
WITH {RESULTS_CTE}
SELECT election_id, district_id, candidate_id, district_name, party_name, share, {_INTENSITY_BY_ELECTION}
FROM candidate_results SEMI JOIN winners USING (nomination_id) WHERE party_name IS NOT NULL"""

MAP_FIRST_VOTE_SHARE_SQL = f"""
WITH {RESULTS_CTE}
SELECT election_id, district_id, candidate_id, party_id, district_name, party_name, share,
       {_INTENSITY_BY_PARTY}
FROM candidate_results WHERE party_name IS NOT NULL"""

MAP_SECOND_VOTE_LEADER_SQL = f"""
WITH {RESULTS_CTE}
SELECT election_id, district_id, party_id, district_name, party_name, share, {_INTENSITY_BY_ELECTION}
FROM leaders"""

MAP_SECOND_VOTE_SHARE_SQL = f"""
WITH {RESULTS_CTE}
SELECT election_id, district_id, party_id, district_name, party_name, share, {_INTENSITY_BY_PARTY}
FROM party_results"""

WINNER_POPULARITY_SQL = f"""
WITH {RESULTS_CTE},
gaps AS (
    SELECT election_id, district_id, candidate_id, w.district_name, w.votes - s.votes AS vote_gap
    FROM winners w JOIN second_results s USING (election_id, district_id, party_id)),
scores AS (
    SELECT g.*, (25 * vote_gap * n - 20 * total)::DOUBLE / nullif(total, 0) AS score
    FROM gaps g
    JOIN (SELECT election_id, sum(vote_gap) AS total, count(*) AS n FROM gaps GROUP BY ALL)
        USING (election_id))
SELECT * EXCLUDE (score), abs(score) AS popularity, score > 0 AS is_popular,
       abs(score) / max(abs(score)) OVER (PARTITION BY election_id) AS intensity
FROM scores"""
