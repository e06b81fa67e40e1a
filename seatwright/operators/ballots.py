"""Build ballot papers, validate submitted ballots and convert them into anonymous votes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.records import first_matching_label, collect_sorted_list
from seatwright.functions.text import trim_token_padding
from seatwright.operators import tokens
from seatwright.operators.contests import get_district_nominees, with_party_name
from seatwright.operators.fanout import cross_join_small_list
from seatwright.operators.hot_keys import grant_claims, salt_hot_keys
from seatwright.operators.joins import flag_matches, never_broadcast, anti_join
from seatwright.operators.lookups import flag_known_place
from seatwright.operators.tally import (
    as_unit_counts,
    sum_per_place,
    sum_votes,
    filter_valid_votes,
)
from seatwright.schemas import VOTE_KINDS, ELECTION_DISTRICT_KEY, PLACEHOLDER_ID

INTAKE_WINDOW = "15 minutes"


def _get_state_lists(nominations: DataFrame) -> DataFrame:
    return nominations.selectExpr(
        "election_id", "list_state_id AS state_id", "party_id"
    ).distinct()


def build_ballot_papers(
    elections: DataFrame,
    districts: DataFrame,
    nominations: DataFrame,
    parties: DataFrame,
) -> DataFrame:
    """Return one row per election and district with its nominees and its state's party lists."""
    candidate_struct = """struct(candidate_id, concat(last_name, ', ', first_name) AS label,
                          coalesce(party_name, '') AS party_name)"""
    candidates = (
        with_party_name(get_district_nominees(nominations), parties, "left")
        .groupBy(*ELECTION_DISTRICT_KEY)
        .agg(
            collect_sorted_list(candidate_struct, ["candidate_id"]).alias("candidates")
        )
    )
    party_lists = (
        with_party_name(_get_state_lists(nominations), parties)
        .groupBy("election_id", "state_id")
        .agg(
            collect_sorted_list("struct(party_id, party_name)", ["party_id"]).alias(
                "parties"
            )
        )
    )
    return (
        cross_join_small_list(districts, elections)
        .join(candidates, ELECTION_DISTRICT_KEY, "left")
        .join(party_lists, ["election_id", "state_id"], "left")
        .selectExpr(
            *ELECTION_DISTRICT_KEY,
            "election_date",
            "district_name",
            "coalesce(candidates, array()) AS candidates",
            "coalesce(parties, array()) AS parties",
        )
    )


def _flag_choices_on_ballot(
    df: DataFrame, nominations: DataFrame, districts: DataFrame
) -> DataFrame:
    """Flag whether a row's candidate and party are on the ballot for its election and district."""
    nominees = nominations.select(*ELECTION_DISTRICT_KEY, "candidate_id").distinct()
    df = flag_matches(df, nominees, "candidate_on_ballot")
    df = df.join(districts.select("district_id", "state_id"), "district_id", "left")
    return flag_matches(df, _get_state_lists(nominations), "party_on_ballot")


def audit_votes(
    counts: DataFrame,
    elections: DataFrame,
    districts: DataFrame,
    nominations: DataFrame,
) -> DataFrame:
    """Count valid votes that match no ballot paper, by election, district, kind and problem."""
    problem = first_matching_label(
        {
            "unknown_election": "NOT known_election",
            "unknown_district": "NOT known_district",
            "no_choice": "choice_id IS NULL",
            "placeholder": f"choice_id = {PLACEHOLDER_ID}",
            "not_on_ballot": "NOT if(kind = 'first', candidate_on_ballot, party_on_ballot)",
        }
    )
    choices = sum_votes(filter_valid_votes(counts)).selectExpr(
        "*", "choice_id AS candidate_id", "choice_id AS party_id"
    )
    flagged = _flag_choices_on_ballot(
        flag_known_place(choices, elections, districts), nominations, districts
    )
    violations = flagged.withColumn("problem", problem).filter("problem IS NOT NULL")
    return sum_votes(violations, *ELECTION_DISTRICT_KEY, "kind", "problem")


def normalize_submissions(submissions: DataFrame) -> DataFrame:
    """Trim token padding and fill null ``first_invalid`` and ``second_invalid`` with False."""
    defaults = {"first_invalid": False, "second_invalid": False}
    return submissions.withColumn("token", trim_token_padding()).fillna(defaults)


def check_submissions(
    submissions: DataFrame,
    token_register: DataFrame,
    nominations: DataFrame,
    districts: DataFrame,
    row_count: int,
    processed: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate submissions and add the token's election, district and ``fault`` (null if valid).

    Both votes must be marked invalid or name a choice on the ballot paper, or the whole submission
    is rejected. Submission ids in ``processed`` are skipped. ``row_count`` is the input row count.
    """
    incoming = normalize_submissions(submissions)
    incoming, issued_tokens = salt_hot_keys(
        incoming, token_register, "token", "submission_id", total=row_count
    )
    incoming = incoming.distinct()
    if processed is not None:
        incoming = anti_join(incoming, processed, "submission_id")
    fault = first_matching_label(
        {
            "unknown_token": "election_id IS NULL",
            "bad_candidate": "NOT (first_invalid OR candidate_on_ballot)",
            "bad_party": "NOT (second_invalid OR party_on_ballot)",
            "token_spent": "is_spent",
        }
    )
    joined = incoming.join(
        never_broadcast(tokens.deduplicate_register(issued_tokens, "salt")),
        ["token", "salt"],
        "left",
    )
    return _flag_choices_on_ballot(joined, nominations, districts).withColumn(
        "fault", fault
    )


def assign_submission_status(checked: DataFrame) -> DataFrame:
    """Add a ``status`` column. Only the earliest valid submission per token is 'accepted'."""
    claim = F.expr("if(fault IS NULL, 1, NULL)")
    status = F.expr("coalesce(fault, if(is_granted, 'accepted', 'token_spent'))")
    return grant_claims(checked, "token", claim, ["ts", "submission_id"]).withColumn(
        "status", status
    )


def get_spent_tokens(checked: DataFrame) -> DataFrame:
    """Return the distinct tokens spent by valid submissions, regardless of submission order."""
    return checked.filter("fault IS NULL").select(*tokens.TOKEN_COLUMNS).distinct()


def extract_accepted_votes(submissions_with_status: DataFrame) -> DataFrame:
    """Unpivot accepted submissions into first and second votes, dropping identifying columns."""
    unpivot_sql = """stack(2, 'first', candidate_id, first_invalid, 'second', party_id, second_invalid)
                AS (kind, choice_id, is_invalid)"""
    return (
        submissions_with_status.filter("status = 'accepted'")
        .selectExpr(*ELECTION_DISTRICT_KEY, unpivot_sql)
        .select("kind", *ELECTION_DISTRICT_KEY, "choice_id", "is_invalid")
    )


def compute_ballot_box_totals(
    spent_tokens: DataFrame, ballot_box: DataFrame
) -> DataFrame:
    """Count spent tokens, first votes and second votes per election and district.

    The three totals are equal in a consistent store.
    """
    votes_by_kind = (
        f"if(kind = '{kind}', votes, 0) AS {kind}_votes" for kind in VOTE_KINDS
    )
    return sum_per_place(
        as_unit_counts(spent_tokens, "spent_tokens"),
        ballot_box.selectExpr(*ELECTION_DISTRICT_KEY, *votes_by_kind),
    )


def reconcile_totals(
    token_register: DataFrame, spent_tokens: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Reconcile issued tokens, ballots and admitted voters per election and district.

    Only aggregates are compared; individual rows are never joined.
    """
    issued_counts = as_unit_counts(
        tokens.deduplicate_register(token_register), "tokens_issued"
    )
    totals = sum_per_place(
        issued_counts,
        as_unit_counts(spent_tokens, "ballots"),
        as_unit_counts(admissions, "admitted"),
    )
    return totals.selectExpr(
        "*",
        "tokens_issued - ballots AS tokens_left",
        "greatest(ballots - admitted, 0) AS excess_ballots",
    )


def update_intake_rate(
    intake_rate: DataFrame, new_submissions: DataFrame, issued_tokens: DataFrame
) -> DataFrame:
    """Add normalized ``new_submissions`` to the 15-minute submission and unknown token counts.

    Attempts are pre-aggregated by window and token before the token lookup, so a repeatedly
    submitted token contributes only one row per window to the join.
    """
    attempts = new_submissions.groupBy(F.window("ts", INTAKE_WINDOW), "token").agg(
        F.expr("count(*) AS submissions")
    )
    known_tokens = never_broadcast(issued_tokens.select("token").distinct())
    new_counts = flag_matches(attempts, known_tokens, "is_issued").selectExpr(
        "window.start AS window_start",
        "submissions",
        "if(is_issued, 0, submissions) AS unknown_tokens",
    )
    return (
        intake_rate.unionByName(new_counts)
        .groupBy("window_start")
        .agg(*(F.sum(name).alias(name) for name in ("submissions", "unknown_tokens")))
    )
