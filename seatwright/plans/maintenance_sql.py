"""DuckDB SQL equivalents of the ``maintenance`` plans, with one statement per constraint."""

from seatwright.plans.counting_sql import SINGLE_VOTES_CTE

_PARENT_ID_QUERIES = {
    "election": "SELECT election_id FROM elections",
    "state": "SELECT state_id FROM states",
    "district": "SELECT district_id FROM districts",
    "party": "SELECT party_id FROM parties",
    "candidate": "SELECT candidate_id FROM nominations UNION SELECT 0",
}


def _rule(table: str, column: str, rule: str, violations_expr: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
                      {violations_expr} AS violations FROM {table}"""


def _foreign_key_check_sql(table: str, column: str, parent: str) -> str:
    is_orphan = (
        f"{column} IS NOT NULL AND {column} NOT IN ({_PARENT_ID_QUERIES[parent]})"
    )
    return _rule(table, column, "reference", f"count(*) FILTER ({is_orphan})")


def _max_length_check_sql(table: str, column: str, max_length: int) -> str:
    return _rule(
        table, column, "length", f"count(*) FILTER (length({column}) > {max_length})"
    )


CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [
        _foreign_key_check_sql("votes", "election_id", "election"),
        _foreign_key_check_sql("votes", "district_id", "district"),
        _foreign_key_check_sql("votes", "party_id", "party"),
        _foreign_key_check_sql("votes", "candidate_id", "candidate"),
        _foreign_key_check_sql("tokens", "election_id", "election"),
        _foreign_key_check_sql("tokens", "district_id", "district"),
        _foreign_key_check_sql("nominations", "election_id", "election"),
        _foreign_key_check_sql("nominations", "district_id", "district"),
        _foreign_key_check_sql("nominations", "party_id", "party"),
        _foreign_key_check_sql("nominations", "list_state_id", "state"),
        _foreign_key_check_sql("districts", "state_id", "state"),
        _foreign_key_check_sql("voters", "district_id", "district"),
        _foreign_key_check_sql("voters", "first_election", "election"),
        _foreign_key_check_sql("voters", "last_election", "election"),
        _foreign_key_check_sql("voters", "last_voted", "election"),
        _max_length_check_sql("voters", "first_name", 60),
        _max_length_check_sql("voters", "last_name", 60),
        _max_length_check_sql("voters", "address", 100),
        _max_length_check_sql("voters", "gender", 1),
        _max_length_check_sql("nominations", "first_name", 60),
        _max_length_check_sql("nominations", "last_name", 60),
        _max_length_check_sql("districts", "district_name", 150),
        _max_length_check_sql("states", "state_name", 30),
        _max_length_check_sql("parties", "party_name", 30),
        _rule(
            "tokens",
            "token",
            "length",
            "count(*) FILTER (length(rtrim(token, ' ')) > 128)",
        ),
        _rule(
            "tokens", "token", "unique", "count(*) - count(DISTINCT rtrim(token, ' '))"
        ),
        _rule("voters", "voter_id", "unique", "count(*) - count(DISTINCT voter_id)"),
        _rule("votes", "election_id", "not_null", "count(*) - count(election_id)"),
        _rule("votes", "district_id", "not_null", "count(*) - count(district_id)"),
    ]
)

AUDIT_STORED_VOTES_SQL = f"""
WITH {SINGLE_VOTES_CTE}
SELECT election_id, district_id, kind, problem, count(*) AS votes FROM (
    SELECT v.*, CASE
        WHEN e.election_id IS NULL THEN 'unknown_election'
        WHEN d.district_id IS NULL THEN 'unknown_district'
        WHEN choice_id IS NULL THEN 'no_choice'
        WHEN choice_id = 0 THEN 'placeholder'
        WHEN kind = 'first' AND NOT EXISTS (
            SELECT 1 FROM nominations n WHERE n.election_id = v.election_id
            AND n.district_id = v.district_id AND n.candidate_id = choice_id) THEN 'not_on_ballot'
        WHEN kind = 'second' AND NOT EXISTS (
            SELECT 1 FROM nominations n WHERE n.election_id = v.election_id
            AND n.list_state_id = d.state_id AND n.party_id = choice_id) THEN 'not_on_ballot'
        END AS problem
    FROM single_votes v
    LEFT JOIN elections e ON e.election_id = v.election_id
    LEFT JOIN districts d ON d.district_id = v.district_id
    WHERE NOT is_invalid)
WHERE problem IS NOT NULL GROUP BY ALL"""
