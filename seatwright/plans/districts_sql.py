"""DuckDB reference queries for ``districts``, using self-joins instead of window functions."""

from seatwright.plans.counting_sql import COUNTS_CTE, TURNOUT_CTE, percent_sql
from seatwright.plans.parliament_sql import swing_sql
from seatwright.plans.seats_sql import WINNERS_CTES

RESULTS_CTE = f"""{COUNTS_CTE}, {WINNERS_CTES},
first_results AS (
    SELECT * FROM runners
    JOIN (SELECT election_id, district_id, sum(votes)::BIGINT AS total FROM firsts GROUP BY ALL)
        USING (election_id, district_id)
    LEFT JOIN parties USING (party_id)),
second_results AS (
    SELECT * FROM seconds
    JOIN (SELECT election_id, district_id, sum(votes)::BIGINT AS total FROM seconds GROUP BY ALL)
        USING (election_id, district_id)
    JOIN districts USING (district_id) JOIN parties USING (party_id)),
candidate_results AS (
    SELECT r.*, first_name || ' ' || last_name AS candidate_name,
           {percent_sql("r.votes", "r.total")} AS share,
           {swing_sql("r.votes", "r.total", "b.votes", "b.total")} AS swing
    FROM first_results r
    LEFT JOIN (SELECT election_id, district_id, party_id, total, sum(votes) AS votes
               FROM first_results GROUP BY ALL) b
      ON b.election_id = r.election_id - 1 AND b.district_id = r.district_id
     AND b.party_id = r.party_id),
party_results AS (
    SELECT r.*, {percent_sql("r.votes", "r.total")} AS share,
           {swing_sql("r.votes", "r.total", "b.votes", "b.total")} AS swing
    FROM second_results r LEFT JOIN second_results b
      ON b.election_id = r.election_id - 1 AND b.district_id = r.district_id
     AND b.party_id = r.party_id),
leaders AS (
    SELECT * FROM party_results r
    WHERE NOT EXISTS (SELECT 1 FROM seconds o WHERE o.election_id = r.election_id
                      AND o.district_id = r.district_id AND o.votes > r.votes))"""

MARGINS_CTE = f"""{COUNTS_CTE}, {WINNERS_CTES},
second_placed AS (
    SELECT * FROM firsts f
    WHERE 1 = (SELECT count(*) FROM firsts o WHERE o.election_id = f.election_id
               AND o.district_id = f.district_id AND o.votes > f.votes)),
wins AS (
    SELECT election_id, district_id, district_name, w.candidate_id, first_name, last_name, party_id,
           s.candidate_id AS runner_up_id, w.votes - s.votes AS margin
    FROM winners w JOIN second_placed s USING (election_id, district_id)),
losses AS (
    SELECT election_id, district_id, r.district_name, r.candidate_id, r.first_name, r.last_name,
           r.party_id, w.candidate_id AS winner_id, r.votes - w.votes AS margin
    FROM runners r JOIN winners w USING (election_id, district_id)
    WHERE r.candidate_id <> w.candidate_id)"""

_VOTE_RANK = (
    "(rank() OVER (PARTITION BY election_id, district_id ORDER BY votes DESC))::INT"
)

DISTRICT_SUMMARY_SQL = f"""
WITH {COUNTS_CTE}, {WINNERS_CTES}, {TURNOUT_CTE}
SELECT election_id, district_id, candidate_id, district_name, first_name, last_name, turnout
FROM winners LEFT JOIN turnouts USING (election_id, district_id)"""

DISTRICT_CANDIDATE_RESULTS_SQL = f"""
WITH {RESULTS_CTE}
SELECT election_id, district_id, candidate_id, candidate_name, party_name, votes, share, swing,
       {_VOTE_RANK} AS vote_rank
FROM candidate_results"""

DISTRICT_PARTY_RESULTS_SQL = f"""
WITH {RESULTS_CTE}
SELECT election_id, district_id, party_id, party_name, votes, share, swing,
       {_VOTE_RANK} AS vote_rank
FROM party_results"""

DISTRICT_REPORT_SQL = f"""
WITH {RESULTS_CTE}, {TURNOUT_CTE}
SELECT election_id, district_id, district_name, coalesce(w.entries, []) AS winners, turnout,
       coalesce(c.entries, []) AS candidates, coalesce(p.entries, []) AS parties
FROM (SELECT DISTINCT election_id, district_id FROM counts WHERE election_id IS NOT NULL)
JOIN districts USING (district_id)
LEFT JOIN turnouts USING (election_id, district_id)
LEFT JOIN (SELECT election_id, district_id,
                  list(first_name || ' ' || last_name ORDER BY candidate_id) AS entries
           FROM winners GROUP BY ALL) w USING (election_id, district_id)
LEFT JOIN (SELECT election_id, district_id,
                  list(struct_pack(candidate_id, candidate_name, party_name, votes, share, swing)
                       ORDER BY votes DESC, candidate_id) AS entries
           FROM candidate_results GROUP BY ALL) c USING (election_id, district_id)
LEFT JOIN (SELECT election_id, district_id,
                  list(struct_pack(party_id, party_name, votes, share, swing)
                       ORDER BY votes DESC, party_id) AS entries
           FROM party_results GROUP BY ALL) p USING (election_id, district_id)"""

RAW_DISTRICT_REPORT_SQL = f"""
WITH {RESULTS_CTE}, {TURNOUT_CTE}
SELECT r.*, turnout FROM (
    SELECT election_id, district_id, 'first' AS kind, candidate_id AS choice_id,
           candidate_name AS choice_name, party_name, votes, share, swing,
           nomination_id IN (SELECT nomination_id FROM winners) AS is_winner
    FROM candidate_results
    UNION ALL
    SELECT election_id, district_id, 'second', party_id, party_name, party_name, votes, share,
           swing, false
    FROM party_results) r
LEFT JOIN turnouts USING (election_id, district_id)
WHERE district_id = (SELECT min(district_id) FROM districts)"""

DISTRICT_LEADING_PARTY_SQL = f"""
WITH {RESULTS_CTE}
SELECT election_id, district_id, party_id, party_name, votes,
       (SELECT count(*) > 1 FROM seconds o WHERE o.election_id = l.election_id
        AND o.district_id = l.district_id AND o.votes = l.votes) AS is_tied
FROM leaders l"""

DISTRICT_OVERVIEW_SQL = f"""
WITH {RESULTS_CTE}
SELECT w.election_id, w.district_id, w.district_name, w.candidate_id,
       p.party_name AS winner_party, l.party_name AS leading_party
FROM winners w LEFT JOIN parties p ON p.party_id = w.party_id
LEFT JOIN leaders l
  ON l.election_id = w.election_id AND l.district_id = w.district_id AND p.party_id IS NOT NULL"""

WINNING_MARGINS_SQL = f"""
WITH {MARGINS_CTE}
SELECT *, (rank() OVER (PARTITION BY election_id ORDER BY margin))::INT AS margin_rank FROM wins"""

LOSING_MARGINS_SQL = f"""
WITH {MARGINS_CTE}
SELECT *, (rank() OVER (PARTITION BY election_id ORDER BY margin DESC))::INT AS margin_rank
FROM losses"""

CLOSEST_RACES_SQL = f"""
WITH {MARGINS_CTE}
SELECT election_id, party_id,
       (row_number() OVER (PARTITION BY election_id, party_id
                           ORDER BY abs(margin), district_id, candidate_id))::INT AS race_no,
       party_name, outcome, candidate_id, first_name, last_name, district_id, district_name, margin
FROM (SELECT *, 'won' AS outcome FROM wins
      UNION ALL
      SELECT *, 'lost' FROM losses ANTI JOIN wins USING (election_id, party_id))
JOIN parties USING (party_id)
QUALIFY race_no <= 10"""
