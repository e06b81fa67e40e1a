"""DuckDB SQL equivalents of the ``seats`` plans, using joins and enumerating every quotient."""

from seatwright.plans.counting_sql import COUNTS_CTE, rounded_ratio_sql

# Integer sort key, scaled with enough precision that distinct quotients never compare equal.
QUOTIENT_SORT_KEY = "votes::HUGEINT * 1000000000000000000 // (2 * k - 1)"

# These CTEs must follow a ``counts`` CTE in the same WITH clause.
WINNERS_CTES = """firsts AS (
    SELECT election_id, district_id, choice_id AS candidate_id, votes
    FROM counts SEMI JOIN districts USING (district_id)
    WHERE kind = 'first' AND NOT is_invalid AND election_id IS NOT NULL),
seconds AS (
    SELECT election_id, district_id, choice_id AS party_id, votes
    FROM counts WHERE kind = 'second' AND NOT is_invalid AND election_id IS NOT NULL),
runners AS (
    SELECT * FROM firsts
    JOIN nominations USING (election_id, district_id, candidate_id)
    JOIN districts USING (district_id)),
winners AS (
    SELECT * FROM runners r
    WHERE NOT EXISTS (SELECT 1 FROM firsts o WHERE o.election_id = r.election_id
                      AND o.district_id = r.district_id AND o.votes > r.votes)),
won AS (SELECT election_id, state_id, party_id, count(*) AS mandates FROM winners GROUP BY ALL),
nationwide AS (SELECT election_id, party_id, sum(votes)::BIGINT AS votes FROM seconds GROUP BY ALL),
totals AS (SELECT election_id, sum(votes)::BIGINT AS total FROM seconds GROUP BY ALL)"""


def build_allocation_ctes(variant: str = "standard") -> str:
    """Build the CTEs that derive ``allocated`` from ``counts`` for the given rule variant."""
    if variant == "exact_divisor":
        divisor_sql = "2 * votes AS numerator, 2 * k - 1 AS denominator"
    else:
        divisor_sql = f"{rounded_ratio_sql('200 * votes', '2 * k - 1')} AS numerator, 100 AS denominator"
    return f"""{WINNERS_CTES},
grounds AS (
    SELECT election_id, party_id, coalesce(n.votes, 0) AS votes,
           coalesce(w.mandates, 0) AS mandates,
           coalesce(20 * n.votes >= total, false) AS by_share,
           coalesce(w.mandates >= 3, false) AS by_mandates,
           coalesce(n.votes > 0 AND is_minority, false) AS by_minority
    FROM nationwide n
    FULL JOIN (SELECT election_id, party_id, count(*) AS mandates FROM winners GROUP BY ALL) w
        USING (election_id, party_id)
    LEFT JOIN totals USING (election_id)
    LEFT JOIN parties USING (party_id)
    WHERE party_id IS NOT NULL),
passed AS (
    SELECT election_id, party_id FROM grounds
    WHERE by_share OR by_mandates OR (by_minority AND {variant == "seat_minorities"})),
state_votes AS (
    SELECT election_id, state_id, party_id, sum(votes)::BIGINT AS votes
    FROM seconds JOIN districts USING (district_id) JOIN passed USING (election_id, party_id)
    GROUP BY ALL),
quotients AS (
    SELECT *, rank() OVER (PARTITION BY election_id, state_id
                           ORDER BY {QUOTIENT_SORT_KEY} DESC) AS quotient_rank
    FROM (SELECT *, unnest(generate_series(1, base_seats)) AS k
          FROM state_votes JOIN states USING (state_id))),
earned AS (
    SELECT election_id, state_id, party_id, count(*) AS seats
    FROM quotients WHERE quotient_rank <= base_seats GROUP BY ALL),
guarantees AS (
    SELECT election_id, state_id, party_id, seats, coalesce(w.mandates, 0) AS mandates,
           greatest(seats, w.mandates) AS guaranteed_seats
    FROM earned FULL JOIN won w USING (election_id, state_id, party_id)
    JOIN passed USING (election_id, party_id)
    WHERE seats > 0 OR {variant == "count_zero_seat_mandates"}),
minimums AS (
    SELECT election_id, party_id, votes, sum(guaranteed_seats)::BIGINT AS k
    FROM guarantees JOIN nationwide USING (election_id, party_id) GROUP BY ALL),
divisors AS (
    SELECT election_id, {divisor_sql}, {QUOTIENT_SORT_KEY} AS lowest FROM minimums
    QUALIFY row_number() OVER (PARTITION BY election_id ORDER BY {QUOTIENT_SORT_KEY}) = 1),
allocated AS (
    SELECT election_id, party_id, votes, {rounded_ratio_sql("votes * denominator", "numerator")} AS seats,
           numerator::DOUBLE / denominator AS divisor
    FROM grounds JOIN divisors USING (election_id)
    WHERE numerator > 0 AND votes > 0 AND (by_share OR by_mandates OR by_minority))"""


ALLOCATION_CTES = f"{COUNTS_CTE}, {build_allocation_ctes()}"

STATE_SEATS_CTES = f"""{ALLOCATION_CTES},
shares AS (
    SELECT election_id, state_id, party_id, s.votes, coalesce(w.mandates, 0) AS mandates,
           a.seats AS national_seats,
           (a.seats - sum(coalesce(w.mandates, 0))
               OVER (PARTITION BY election_id, party_id))::BIGINT AS to_give
    FROM state_votes s JOIN allocated a USING (election_id, party_id)
    LEFT JOIN won w USING (election_id, state_id, party_id)),
offers AS (
    SELECT *, {QUOTIENT_SORT_KEY} AS exact, votes / (k - 0.5::DOUBLE) AS quotient,
           row_number() OVER (PARTITION BY election_id, party_id
                              ORDER BY {QUOTIENT_SORT_KEY} DESC, state_id) AS turn
    FROM (SELECT *, unnest(generate_series(mandates + 1, mandates + greatest(to_give, 0) + 1)) AS k
          FROM shares)),
state_seats AS (
    SELECT election_id, state_id, party_id, votes, mandates,
           mandates + count(*) FILTER (turn <= to_give) AS seats, to_give < 0 AS is_infeasible
    FROM offers GROUP BY election_id, state_id, party_id, votes, mandates, to_give)"""

REMAINING_CANDIDATES_CTES = """listed AS (
    SELECT * FROM nominations ANTI JOIN winners USING (election_id, candidate_id)
    WHERE party_id IS NOT NULL AND list_state_id IS NOT NULL AND list_position IS NOT NULL),
remaining AS (
    SELECT *, (SELECT 1 + count(*) FROM listed o
               WHERE o.election_id = l.election_id AND o.party_id = l.party_id
                 AND o.list_state_id = l.list_state_id
                 AND o.list_position < l.list_position)::INT AS list_rank
    FROM listed l)"""

DISTRICT_WINNERS_SQL = f"""
WITH {COUNTS_CTE}, {WINNERS_CTES}
SELECT election_id, district_id, candidate_id, state_id, party_id, votes,
       (SELECT count(*) > 1 FROM firsts o WHERE o.election_id = w.election_id
        AND o.district_id = w.district_id AND o.votes = w.votes) AS is_tied
FROM winners w"""

DIRECT_MANDATES_SQL = f"WITH {COUNTS_CTE}, {WINNERS_CTES} SELECT * FROM won"

QUALIFIED_PARTIES_SQL = f"""
WITH {ALLOCATION_CTES} SELECT *, by_share OR by_mandates OR by_minority AS is_qualified FROM grounds"""

STATE_PARTY_VOTES_SQL = f"WITH {ALLOCATION_CTES} SELECT * FROM state_votes"

QUOTIENT_RANKING_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT election_id, state_id, party_id, k::INT AS k, votes / (k - 0.5::DOUBLE) AS quotient,
       quotient_rank::INT AS quotient_rank
FROM quotients"""

PROPORTIONAL_SEATS_SQL = f"WITH {ALLOCATION_CTES} SELECT * FROM guarantees"

NATIONAL_DIVISOR_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT election_id, party_id, votes, k AS minimum_seats,
       votes / (k - 0.5::DOUBLE) AS votes_per_seat, numerator::DOUBLE / denominator AS divisor,
       {QUOTIENT_SORT_KEY} = lowest AS sets_divisor
FROM minimums JOIN divisors USING (election_id)"""

PARTY_SEATS_SQL = f"WITH {ALLOCATION_CTES} SELECT * FROM allocated"

MAJORITY_SEATS_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT election_id, party_id, votes, counted_votes, 2 * votes > counted_votes AS has_majority,
       a.seats AS plain_seats,
       CASE WHEN 2 * votes > counted_votes
            THEN greatest(a.seats, 1 + {rounded_ratio_sql("counted_votes * denominator", "2 * numerator")})
            ELSE a.seats END AS seats
FROM allocated a JOIN divisors USING (election_id)
JOIN (SELECT election_id, sum(votes)::BIGINT AS counted_votes FROM state_votes GROUP BY ALL)
    USING (election_id)"""

# Omits the ``divisor`` column, since any value between the two bounds is valid.
PARTY_DIVISOR_BOUNDS_SQL = f"""
WITH {STATE_SEATS_CTES},
edges AS (
    SELECT election_id, party_id, national_seats AS seats,
           CASE WHEN to_give < 0 THEN 'infeasible'
                WHEN max(exact) FILTER (turn = to_give) = max(exact) FILTER (turn = to_give + 1)
                THEN 'tied' ELSE 'found' END AS status,
           max(quotient) FILTER (turn = to_give + 1) AS low,
           max(quotient) FILTER (turn = to_give) AS high
    FROM offers GROUP BY election_id, party_id, national_seats, to_give)
SELECT election_id, party_id, seats, status,
       CASE WHEN status = 'found' THEN low END AS divisor_low,
       CASE WHEN status = 'found' THEN high END AS divisor_high
FROM edges"""

STATE_PARTY_SEATS_SQL = f"WITH {STATE_SEATS_CTES} SELECT * FROM state_seats"

REMAINING_LIST_CANDIDATES_SQL = f"""
WITH {COUNTS_CTE}, {WINNERS_CTES}, {REMAINING_CANDIDATES_CTES}
SELECT nomination_id, election_id, party_id, list_state_id, candidate_id, list_position, list_rank
FROM remaining"""

OPEN_LIST_SEATS_SQL = f"""
WITH {STATE_SEATS_CTES}, {REMAINING_CANDIDATES_CTES}
SELECT *, greatest(open_seats - filled_seats, 0) AS empty_seats FROM (
    SELECT s.election_id, s.state_id, s.party_id, seats - mandates AS open_seats,
           count(r.nomination_id) AS remaining,
           count(*) FILTER (list_rank <= seats - mandates) AS filled_seats
    FROM state_seats s LEFT JOIN remaining r
      ON r.election_id = s.election_id AND r.party_id = s.party_id AND r.list_state_id = s.state_id
    GROUP BY ALL)"""

_ALL_VARIANTS_SQL = " UNION ALL ".join(
    f"""(WITH {build_allocation_ctes(variant)}
         SELECT '{variant}' AS rule_variant, election_id, party_id,
                coalesce(k, 0) AS minimum_seats, seats
         FROM allocated LEFT JOIN minimums USING (election_id, party_id))"""
    for variant in (
        "standard",
        "exact_divisor",
        "count_zero_seat_mandates",
        "seat_minorities",
    )
)

SEAT_RULE_COMPARISON_SQL = f"""
WITH {COUNTS_CTE}, variants AS ({_ALL_VARIANTS_SQL})
SELECT v.*, v.seats - coalesce(s.seats, 0) AS seat_change,
       (sum(v.seats) OVER (PARTITION BY v.rule_variant, v.election_id))::BIGINT AS total_seats
FROM variants v LEFT JOIN variants s
  ON s.rule_variant = 'standard' AND s.election_id = v.election_id AND s.party_id = v.party_id"""
