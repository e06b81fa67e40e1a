"""Schemas of the base tables, and their shared keys and constants."""

FIRST_VOTE = "first"
SECOND_VOTE = "second"
VOTE_KINDS = (FIRST_VOTE, SECOND_VOTE)

# Placeholder candidate and party for unmatched votes.
PLACEHOLDER_ID = 0
PLACEHOLDER_NAME = "(unassigned)"

# Composite key identifying a district within an election.
ELECTION_DISTRICT_KEY = ["election_id", "district_id"]

# Grouping key covering every attribute of an anonymous vote. ``choice_id`` is a candidate ID for
# first votes and a party ID for second votes.
COUNT_KEY = [*ELECTION_DISTRICT_KEY, "kind", "choice_id", "is_invalid"]

# Result sheets have no fixed schema because their columns depend on which parties ran.
TABLE_SCHEMAS = {
    "elections": "election_id bigint NOT NULL, election_date date NOT NULL",
    "states": """
        state_id bigint NOT NULL, state_code string NOT NULL, state_name string NOT NULL,
        base_seats int NOT NULL""",
    "districts": """
        district_id bigint NOT NULL, district_name string NOT NULL, state_id bigint NOT NULL""",
    "parties": """
        party_id bigint NOT NULL, party_name string NOT NULL, is_minority boolean,
        display_order int""",
    "nominations": """
        nomination_id bigint NOT NULL, election_id bigint NOT NULL, candidate_id bigint NOT NULL,
        first_name string NOT NULL, last_name string NOT NULL, birth_year int NOT NULL,
        party_id bigint, district_id bigint, list_state_id bigint, list_position int""",
    "votes": """
        vote_id bigint NOT NULL, kind string NOT NULL, election_id bigint, district_id bigint,
        candidate_id bigint, party_id bigint, is_invalid boolean NOT NULL""",
    "voters": """
        voter_id bigint NOT NULL, first_name string NOT NULL, last_name string NOT NULL,
        birth_date date NOT NULL, address string NOT NULL, gender string NOT NULL,
        district_id bigint NOT NULL, first_election bigint NOT NULL, last_election bigint,
        last_voted bigint""",
    "tokens": "token string NOT NULL, election_id bigint NOT NULL, district_id bigint NOT NULL",
    "submissions": """
        submission_id bigint NOT NULL, ts timestamp NOT NULL, token string, candidate_id bigint,
        party_id bigint, first_invalid boolean, second_invalid boolean""",
    "desk_requests": """
        request_id bigint NOT NULL, ts timestamp NOT NULL, request_type string NOT NULL,
        election_id bigint, voter_id bigint, district_id bigint, token_count int,
        person struct<first_name: string, last_name: string, birth_date: date, address: string,
                      gender: string>""",
    "candidate_file": """
        file_name string NOT NULL, last_name string, first_name string, birth_year string,
        election_date string, district_id bigint, party_name string, state_code string,
        list_position string""",
}

# Schemas for the vote tables (``first_votes`` and ``second_votes``) and for all count tables.
VOTE_TABLE_SCHEMA = """
    vote_id bigint, election_id bigint, district_id bigint, choice_id bigint, is_invalid boolean"""
COUNT_TABLE_SCHEMA = """
    election_id bigint, district_id bigint, kind string, choice_id bigint, is_invalid boolean,
    votes bigint"""

# Tables populated only by jobs. They are empty until first written.
LEDGER_SCHEMAS = {
    "candidates": "candidate_id bigint, first_name string, last_name string, birth_year int",
    "party_lists": "list_id bigint, election_id bigint, state_id bigint, party_name string",
    "issued_tokens": """
        request_id bigint, token_no int, election_id bigint, district_id bigint, token string""",
    "spent_tokens": "token string, election_id bigint, district_id bigint, submission_id bigint",
    "refused_token_requests": """
        request_id bigint, election_id bigint, district_id bigint, token_count int,
        reason string""",
    "ballot_box": COUNT_TABLE_SCHEMA,
    "archived_counts": COUNT_TABLE_SCHEMA,
    "enrolments": "request_id bigint, voter_id bigint",
    "refused_enrolments": """
        request_id bigint, ts timestamp, election_id bigint, district_id bigint, voter_id bigint,
        person struct<first_name: string, last_name: string, birth_date: date, address: string,
                      gender: string>,
        reason string""",
    "refused_submissions": """
        submission_id bigint, ts timestamp, election_id bigint, district_id bigint,
        reason string""",
    "admissions": """
        request_id bigint, election_id bigint, voter_id bigint, district_id bigint,
        previous_voted bigint""",
    "refused_checkins": """
        request_id bigint, ts timestamp, election_id bigint, voter_id bigint, district_id bigint,
        reason string""",
    "counted_voters": "election_id bigint, voter_id bigint, district_id bigint",
    "counted_submissions": "submission_id bigint",
    "live_turnout": """
        election_id bigint, district_id bigint, eligible bigint, voted_before bigint,
        checked_in bigint, turnout double""",
    "intake_rate": "window_start timestamp, submissions bigint, unknown_tokens bigint",
}
