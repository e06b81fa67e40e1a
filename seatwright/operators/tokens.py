"""Single-use voting tokens. A token determines the election and district of its ballot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.records import first_matching_label
from seatwright.functions.text import trim_token_padding
from seatwright.operators.fanout import repeat_rows
from seatwright.operators.joins import anti_join
from seatwright.operators.lookups import flag_known_place
from seatwright.schemas import ELECTION_DISTRICT_KEY

TOKEN_COLUMNS = ["token", *ELECTION_DISTRICT_KEY]

# Spark's uuid() uses a seeded PRNG, so one token could be used to predict the next. Java's uses
# 122 cryptographically secure bits, giving a collision probability of 1e-13 for a trillion tokens.
SECRET_TOKEN_EXPR = "java_method('java.util.UUID', 'randomUUID')"


def validate_requests(
    requests: DataFrame, elections: DataFrame, districts: DataFrame
) -> DataFrame:
    """Deduplicate token requests and add a rejection ``reason``, which is null if valid."""
    rejection_reason = first_matching_label(
        {
            "unknown_election": "NOT known_election",
            "unknown_district": "NOT known_district",
            "bad_count": "token_count IS NULL OR token_count <= 0",
        }
    )
    token_requests = requests.filter("request_type = 'tokens'").select(
        "request_id", *ELECTION_DISTRICT_KEY, "token_count"
    )
    return flag_known_place(token_requests.distinct(), elections, districts).select(
        "request_id",
        *ELECTION_DISTRICT_KEY,
        "token_count",
        rejection_reason.alias("reason"),
    )


def generate_tokens(requests: DataFrame) -> DataFrame:
    """Generate ``token_count`` tokens per request. Nondeterministic, so write the result once."""
    token_rows = repeat_rows(
        requests.select("request_id", *ELECTION_DISTRICT_KEY, "token_count"),
        "token_count",
        "token_no",
    )
    return token_rows.selectExpr(
        "request_id",
        "cast(token_no AS int) AS token_no",
        *ELECTION_DISTRICT_KEY,
        f"{SECRET_TOKEN_EXPR} AS token",
    )


def build_register(
    tokens: DataFrame, spent_tokens: DataFrame | None = None
) -> DataFrame:
    """Build the token register, with one row per issuance and one per use."""
    issued_tokens = tokens.select(
        trim_token_padding().alias("token"),
        *ELECTION_DISTRICT_KEY,
        F.lit(False).alias("is_spent"),
    )
    return (
        issued_tokens
        if spent_tokens is None
        else issued_tokens.unionByName(
            spent_tokens.selectExpr(*TOKEN_COLUMNS, "true AS is_spent")
        )
    )


def deduplicate_register(token_register: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by token and ``extra_keys``, keeping the lowest (election, district) pair."""
    return (
        token_register.groupBy("token", *extra_keys)
        .agg(
            F.expr("min(struct(election_id, district_id)) AS place"),
            F.expr("any(is_spent) AS is_spent"),
        )
        .select("token", *extra_keys, "place.*", "is_spent")
    )


def filter_unspent(tokens: DataFrame, spent_tokens: DataFrame) -> DataFrame:
    """Return tokens not spent anywhere, once per election and district they were issued in."""
    return (
        anti_join(build_register(tokens), spent_tokens, "token")
        .select(*TOKEN_COLUMNS)
        .distinct()
    )
