"""DuckDB SQL equivalent of ``workflows.close_polling_day``."""

from seatwright.plans.counting_sql import ELIGIBLE_CTE, percent_sql
from seatwright.plans.intake_sql import MERGED_CTE
from seatwright.plans.roll_sql import CHECKINS_CTE

VOTE_METRICS_SQL = """SELECT election_id, district_id,
           CASE WHEN is_invalid THEN 'invalid_' ELSE 'valid_' END || kind, votes"""


def build_control_metrics_sql(*metric_names: str) -> str:
    """Build SQL that pivots ``figures`` on ``name``, summing ``n`` per election and district.

    The result also includes a turnout column.
    """
    metric_names += (
        "eligible",
        "valid_first",
        "invalid_first",
        "valid_second",
        "invalid_second",
    )
    sum_exprs = (
        f"coalesce(sum(n) FILTER (name = '{name}'), 0)::BIGINT AS {name}"
        for name in metric_names
    )
    ballots_expr = (
        "greatest(valid_first + invalid_first, valid_second + invalid_second)"
    )
    return f"""
SELECT *, CASE WHEN eligible > 0 AND {ballots_expr} > 0
               THEN {percent_sql(ballots_expr, "eligible")} END AS turnout
FROM (SELECT election_id, district_id, {", ".join(sum_exprs)} FROM figures GROUP BY ALL)"""


CLOSE_POLLING_DAY_SQL = f"""
WITH {MERGED_CTE}, {CHECKINS_CTE}, {ELIGIBLE_CTE},
marked AS (
    SELECT district_id, coalesce(latest, last_voted) AS last_voted FROM voters
    LEFT JOIN (SELECT voter_id, max(election_id) AS latest FROM admissible GROUP BY ALL)
        USING (voter_id)),
figures AS (
    SELECT election_id, district_id, 'admitted' AS name, 1 AS n
    FROM verdicts WHERE status = 'admitted'
    UNION ALL
    SELECT last_voted, district_id, 'marked_voted', 1 FROM marked WHERE last_voted IS NOT NULL
    UNION ALL
    SELECT election_id, district_id, 'new_ballots', 1 FROM accepted
    UNION ALL
    SELECT election_id, district_id, 'tokens_left', count(DISTINCT rtrim(token, ' '))
    FROM tokens WHERE rtrim(token, ' ') NOT IN (SELECT text FROM accepted) GROUP BY ALL
    UNION ALL
    SELECT election_id, district_id, 'eligible', eligible FROM entitled
    UNION ALL
    {VOTE_METRICS_SQL} FROM merged)
{build_control_metrics_sql("admitted", "marked_voted", "new_ballots", "tokens_left")}"""
