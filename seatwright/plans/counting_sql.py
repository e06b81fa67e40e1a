"""DuckDB reference queries for ``counting``, plus CTEs and helpers shared with other queries."""


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL that rounds a ratio of integers to the nearest integer, half away from zero."""
    n = f"({numerator})::HUGEINT"
    d = f"({denominator})::HUGEINT"
    return (
        f"(sign({n}) * (abs({n}) // {d} + (2 * (abs({n}) % {d}) >= {d})::INT))::BIGINT"
    )


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded to one decimal place."""
    return f"{rounded_ratio_sql(f'1000 * ({numerator})::HUGEINT', denominator)}::DOUBLE / 10"


SINGLE_VOTES_CTE = """single_votes AS (
    SELECT vote_id, election_id, district_id, kind, is_invalid,
           CASE kind WHEN 'first' THEN candidate_id ELSE party_id END AS choice_id
    FROM votes WHERE kind IN ('first', 'second'))"""

COUNTS_CTE = f"""{SINGLE_VOTES_CTE},
counts AS (
    SELECT election_id, district_id, kind, choice_id, is_invalid, count(*) AS votes
    FROM single_votes GROUP BY ALL)"""

ELIGIBLE_CTE = """entitled AS (
    SELECT e.election_id, v.district_id, count(*) AS eligible
    FROM voters v JOIN elections e ON v.first_election <= e.election_id
    WHERE v.last_election IS NULL OR v.last_election >= e.election_id
    GROUP BY ALL)"""

TURNOUT_CTE = f"""{ELIGIBLE_CTE},
cast_ballots AS (
    SELECT election_id, district_id, max(n) AS ballots
    FROM (SELECT election_id, district_id, kind, count(*) AS n FROM single_votes GROUP BY ALL)
    GROUP BY ALL),
turnouts AS (
    SELECT election_id, district_id, eligible, ballots, {percent_sql("ballots", "eligible")} AS turnout
    FROM entitled JOIN cast_ballots USING (election_id, district_id))"""

FIRST_VOTE_TALLY_SQL = """
SELECT election_id, district_id, candidate_id, count(*) AS votes
FROM votes WHERE kind = 'first' AND NOT is_invalid GROUP BY ALL"""

SECOND_VOTE_TALLY_SQL = """
SELECT election_id, district_id, party_id, count(*) AS votes
FROM votes WHERE kind = 'second' AND NOT is_invalid GROUP BY ALL"""

DISTRICT_VOTE_TOTALS_SQL = """
SELECT election_id, district_id,
       count(*) FILTER (kind = 'first' AND NOT is_invalid) AS valid_first,
       count(*) FILTER (kind = 'first' AND is_invalid) AS invalid_first,
       count(*) FILTER (kind = 'second' AND NOT is_invalid) AS valid_second,
       count(*) FILTER (kind = 'second' AND is_invalid) AS invalid_second
FROM votes WHERE kind IN ('first', 'second') GROUP BY ALL"""

PARTY_VOTES_SQL = """
WITH valid AS (SELECT * FROM votes WHERE kind = 'second' AND NOT is_invalid)
SELECT p.*, t.total_votes
FROM (SELECT election_id, party_id, count(*) AS votes FROM valid GROUP BY ALL) p
JOIN (SELECT election_id, count(*) AS total_votes FROM valid GROUP BY ALL) t
  ON p.election_id IS NOT DISTINCT FROM t.election_id"""

ELIGIBLE_VOTERS_SQL = f"WITH {ELIGIBLE_CTE} SELECT * FROM entitled"

TURNOUT_SQL = f"""
WITH {SINGLE_VOTES_CTE}, {TURNOUT_CTE}
SELECT *, (SELECT 1 + count(*) FROM turnouts o
           WHERE o.election_id = t.election_id AND o.turnout > t.turnout)::INT AS turnout_rank
FROM turnouts t"""

WRITE_VOTE_STORE_SQL = f"""
WITH {SINGLE_VOTES_CTE}
SELECT kind, election_id, district_id, count(*) AS stored_rows,
       count(*) FILTER (is_invalid) AS invalid_rows,
       min(vote_id) AS min_vote_id, max(vote_id) AS max_vote_id
FROM single_votes GROUP BY ALL"""

REFRESH_TALLIES_SQL = f"""
WITH {SINGLE_VOTES_CTE}, {ELIGIBLE_CTE}
SELECT kind || '_valid' AS tally, election_id, district_id, choice_id, count(*) AS total
FROM single_votes WHERE NOT is_invalid GROUP BY ALL
UNION ALL
SELECT kind || '_invalid', election_id, district_id, NULL, count(*)
FROM single_votes WHERE is_invalid GROUP BY kind, election_id, district_id
UNION ALL
SELECT 'eligible', election_id, district_id, NULL, eligible FROM entitled"""

ARCHIVE_PAST_ELECTIONS_SQL = f"""
WITH {COUNTS_CTE},
held AS (SELECT max(election_id) AS latest FROM counts SEMI JOIN elections USING (election_id))
SELECT * EXCLUDE (votes, latest),
       CASE WHEN election_id < latest THEN votes ELSE 0 END AS archived_votes,
       votes - archived_votes AS single_votes
FROM counts, held"""
