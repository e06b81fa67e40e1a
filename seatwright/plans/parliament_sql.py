"""DuckDB SQL equivalents of the ``parliament`` plans."""

from seatwright.plans.counting_sql import COUNTS_CTE, percent_sql
from seatwright.plans.seats_sql import (
    ALLOCATION_CTES,
    REMAINING_CANDIDATES_CTES,
    STATE_SEATS_CTES,
    WINNERS_CTES,
)
from seatwright.plans.sheets_sql import SHEET_COUNTS_CTES


def swing_sql(votes: str, total: str, previous_votes: str, previous_total: str) -> str:
    """Build SQL for the difference between two vote shares, in percentage points to one decimal."""
    numerator = (
        f"{votes}::HUGEINT * {previous_total} - {previous_votes}::HUGEINT * {total}"
    )
    return percent_sql(numerator, f"{total}::HUGEINT * {previous_total}")


SEAT_COMPOSITION_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT election_id, party_id, party_name, seats,
       (row_number() OVER (PARTITION BY election_id ORDER BY party_name))::INT AS sort_order
FROM allocated JOIN parties USING (party_id)"""

NATIONAL_VOTE_SHARES_SQL = f"""
WITH {COUNTS_CTE}, {WINNERS_CTES}
SELECT election_id, party_id, party_name, display_order, votes, {percent_sql("votes", "total")} AS share
FROM nationwide JOIN totals USING (election_id) JOIN parties USING (party_id)
WHERE display_order IS NOT NULL"""

PARTIES_WITH_VOTES_SQL = """
SELECT *, (row_number() OVER (PARTITION BY election_id ORDER BY party_name))::INT AS sort_order
FROM (SELECT DISTINCT election_id, party_id, party_name FROM votes JOIN parties USING (party_id)
      WHERE kind = 'second' AND NOT is_invalid AND election_id IS NOT NULL)"""

RESULT_SERIES_JSON_SQL = f"""
SELECT election_id, coalesce(s.json, '[]') AS seats_json, coalesce(v.json, '[]') AS shares_json,
       coalesce(s.n, 0)::INT AS seat_entries, coalesce(v.n, 0)::INT AS share_entries,
       coalesce(s.total, 0)::BIGINT AS total_seats
FROM (SELECT election_id, count(*) AS n, sum(seats) AS total,
             to_json(list({{'name': party_name, 'y': seats}} ORDER BY sort_order))::VARCHAR AS json
      FROM ({SEAT_COMPOSITION_SQL}) GROUP BY election_id) s
FULL JOIN (
      SELECT election_id, count(*) AS n,
             to_json(list(json_array(party_name, share)
                          ORDER BY display_order, party_id))::VARCHAR AS json
      FROM ({NATIONAL_VOTE_SHARES_SQL}) GROUP BY election_id) v USING (election_id)"""

MEMBER_DIRECTORY_SQL = f"""
WITH {STATE_SEATS_CTES}, {REMAINING_CANDIDATES_CTES},
elected AS (
    SELECT nomination_id, state_id, 'direct' AS seat_type, district_id, district_name FROM winners
    UNION ALL
    SELECT nomination_id, s.state_id, 'list', NULL, NULL
    FROM remaining r JOIN state_seats s
      ON r.election_id = s.election_id AND r.party_id = s.party_id AND r.list_state_id = s.state_id
    WHERE list_rank <= seats - mandates)
SELECT nomination_id, election_id, candidate_id, first_name, last_name, party_name, state_name,
       seat_type, e.district_id, district_name,
       (row_number() OVER (PARTITION BY election_id
                           ORDER BY last_name, first_name, nomination_id))::INT AS sort_order
FROM elected e JOIN nominations USING (nomination_id)
JOIN parties USING (party_id) JOIN states USING (state_id)"""

OVERHANG_REPORT_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT election_id, state_id, party_id, state_name, party_name, mandates,
       seats AS proportional_seats, mandates - seats AS overhang,
       (row_number() OVER (PARTITION BY election_id
                           ORDER BY state_name, state_id, party_id))::INT AS sort_order
FROM earned JOIN won USING (election_id, state_id, party_id)
JOIN states USING (state_id) JOIN parties USING (party_id)
WHERE mandates > seats"""

ELECTION_COMPARISON_SQL = f"""
WITH {ALLOCATION_CTES},
results AS (
    SELECT election_id, party_id, n.votes, seats
    FROM nationwide n LEFT JOIN allocated USING (election_id, party_id)),
held AS (SELECT election_id, party_id, list(DISTINCT district_id) AS ids FROM winners GROUP BY ALL),
pairs AS (
    SELECT DISTINCT t.election_id AS e, party_id AS p, party_name, t.total, b.total AS total_before
    FROM totals t JOIN totals b ON b.election_id = t.election_id - 1
    JOIN nationwide n ON n.election_id IN (t.election_id, b.election_id)
    JOIN parties USING (party_id))
SELECT e AS election_id, p AS party_id, party_name,
       {percent_sql("coalesce(r.votes, 0)", "total")} AS share,
       {swing_sql("r.votes", "total", "rb.votes", "total_before")} AS swing,
       coalesce(r.seats, 0) AS seats, coalesce(rb.seats, 0) AS previous_seats,
       len(list_intersect(coalesce(h.ids, []), coalesce(hb.ids, []))) AS districts_kept,
       coalesce(len(h.ids), 0) - districts_kept AS districts_gained,
       coalesce(len(hb.ids), 0) - districts_kept AS districts_lost
FROM pairs
LEFT JOIN results r ON r.election_id = e AND r.party_id = p
LEFT JOIN results rb ON rb.election_id = e - 1 AND rb.party_id = p
LEFT JOIN held h ON h.election_id = e AND h.party_id = p
LEFT JOIN held hb ON hb.election_id = e - 1 AND hb.party_id = p"""

VOTE_SHARE_HISTORY_SQL = f"""
WITH {SHEET_COUNTS_CTES},
cast_votes AS (
    SELECT election_id, party_id, 'votes' AS source, count(*) AS votes
    FROM votes WHERE kind = 'second' AND NOT is_invalid GROUP BY ALL),
chosen AS (
    SELECT *, sum(votes) OVER (PARTITION BY election_id)::BIGINT AS total
    FROM (SELECT * FROM cast_votes
          UNION ALL
          SELECT election_id, choice_id, 'sheets', sum(votes)::BIGINT
          FROM counts ANTI JOIN cast_votes USING (election_id)
          WHERE kind = 'second' AND NOT is_invalid GROUP BY ALL)),
history AS (
    SELECT election_id, coalesce(source, 'none') AS source, coalesce(total, 0) AS total_votes,
           coalesce(list(struct_pack(party_id, party_name, votes,
                                     share := {percent_sql("votes", "total")})
                         ORDER BY display_order, party_id)
                    FILTER (display_order IS NOT NULL), []) AS shares
    FROM elections LEFT JOIN chosen USING (election_id) LEFT JOIN parties USING (party_id)
    GROUP BY election_id, chosen.source, total)
SELECT e.election_id AS up_to_election, h.*
FROM elections e JOIN history h ON h.election_id <= e.election_id"""
