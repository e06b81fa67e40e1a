"""Estimates and projections for polling day and election night."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.operators.fanout import cross_join_small_list
from seatwright.operators.national import filter_charted_parties
from seatwright.operators.tally import sum_votes, filter_valid_votes
from seatwright.schemas import ELECTION_DISTRICT_KEY, SECOND_VOTE
from seatwright.sources.scratch import materialize

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14

# Weight of the national trend in a projection, as an equivalent number of votes counted in a state.
NATIONAL_TREND_VOTES = 200


def estimate_vote_shares(
    votes: DataFrame, parties: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Estimate charted parties' shares from a random sample of each election's valid second votes.

    ``votes`` has one row per vote. Bernoulli sampling selects ``sample_size`` rows on average
    without a sort or shuffle. The actual size varies by about the square root of ``sample_size``.
    Elections with fewer votes are counted in full.
    """
    votes = filter_valid_votes(votes, SECOND_VOTE).filter("election_id IS NOT NULL")
    sample_rates = votes.groupBy("election_id").agg(
        F.expr(f"{sample_size:d} / count(*) AS chance")
    )
    sample_rates = materialize(sample_rates, "sampling-chances")
    sample_counts = (
        votes.select("election_id", "choice_id", F.rand(seed).alias("draw"))
        .join(sample_rates, "election_id")
        .filter("draw < chance")
        .groupBy("election_id", F.expr("choice_id AS party_id"))
        .agg(F.expr("count(*) AS drawn"))
    )
    charted_parties = filter_charted_parties(parties).select("party_id", "party_name")
    return (
        cross_join_small_list(sample_rates, charted_parties)
        .join(sample_counts, ["election_id", "party_id"], "full")
        .selectExpr(
            "*",
            "coalesce(sum(drawn) OVER (PARTITION BY election_id), 0) AS sample_size",
        )
        .filter("party_name IS NOT NULL")
        .selectExpr(
            "election_id",
            "party_id",
            "party_name",
            "sample_size",
            "coalesce(try_divide(100 * drawn, sample_size), 0) AS estimated_share",
        )
    )


def estimate_voters_by_hour(checkins: DataFrame) -> DataFrame:
    """Estimate distinct voters per UTC hour and cumulatively through the end of that hour.

    Only fixed-size HyperLogLog sketches are shuffled. Cumulative counts use their running union.
    """
    cumulative_sketch_sql = (
        "hll_union_agg(sketch) OVER (PARTITION BY election_id ORDER BY window.start)"
    )
    return (
        checkins.filter("election_id IS NOT NULL AND voter_id IS NOT NULL")
        .groupBy("election_id", F.window("ts", "1 hour"))
        .agg(F.expr(f"hll_sketch_agg(voter_id, {SKETCH_BITS}) AS sketch"))
        .selectExpr(
            "election_id",
            "window.start AS hour_start",
            "hll_sketch_estimate(sketch) AS voters_in_hour",
            f"hll_sketch_estimate({cumulative_sketch_sql}) AS voters_so_far",
        )
    )


def compute_district_shares(
    counts: DataFrame, districts: DataFrame, parties: DataFrame
) -> DataFrame:
    """Compute each charted party's unrounded second-vote ``share`` of each district's ``total``.

    Parties with no votes in a district get a share of 0.
    """
    district_votes = sum_votes(
        filter_valid_votes(counts, SECOND_VOTE), *ELECTION_DISTRICT_KEY, "choice_id"
    ).join(districts, "district_id")
    return (
        cross_join_small_list(
            district_votes, filter_charted_parties(parties).select("party_id")
        )
        .groupBy(*ELECTION_DISTRICT_KEY, "state_id", "party_id")
        .agg(
            F.expr(
                "100 * sum(if(choice_id = party_id, votes, 0)) / sum(votes) AS share"
            ),
            F.expr("sum(votes) AS total"),
        )
    )


def project_shares(shares: DataFrame, election_id: int) -> DataFrame:
    """Predict shares for unreported districts that have results from the previous election.

    The model is ``share = party's state intercept + persistence * previous share``, fitted to the
    reported districts by vote-weighted least squares. Persistence is near 1 when differences
    between districts are stable across elections and near 0 when they are mostly noise. The
    intercept of a state with few counted votes is shrunk toward the national trend.
    """
    current_shares = shares.filter(F.col("election_id") == election_id).drop(
        "election_id", "state_id"
    )
    party_window = "PARTITION BY party_id"
    state_window = "PARTITION BY party_id, state_id"

    def weighted_mean_sql(column: str, window: str) -> str:
        return f"try_divide(sum(total * {column}) OVER ({window}), sum(total) OVER ({window}))"

    paired_shares = (
        shares.filter(F.col("election_id") == election_id - 1)
        .selectExpr("district_id", "state_id", "party_id", "share AS previous_share")
        .join(current_shares, ["district_id", "party_id"], "left")
        .selectExpr(
            "*",
            f"{weighted_mean_sql('share', party_window)} AS national_now",
            f"{weighted_mean_sql('previous_share', party_window)} AS national_before",
            f"{weighted_mean_sql('share', state_window)} AS state_now",
            f"{weighted_mean_sql('previous_share', state_window)} AS state_before",
            f"coalesce(sum(total) OVER ({state_window}), 0) AS state_votes",
        )
    )
    covariance = "sum(total * (previous_share - state_before) * (share - state_now))"
    variance = "sum(total * pow(previous_share - state_before, 2))"
    slope = f"if({variance} > 1e-9 * sum(total), {covariance} / {variance}, 1)"
    intercept = f"""
        (state_votes * coalesce(state_now - persistence * state_before, 0)
         + {NATIONAL_TREND_VOTES} * coalesce(national_now - persistence * national_before, 0))
        / (state_votes + {NATIONAL_TREND_VOTES})"""
    return (
        paired_shares.filter("share IS NULL")
        .withColumn(
            "persistence",
            paired_shares.selectExpr(f"least(greatest({slope}, 0), 1)").scalar(),
        )
        .selectExpr(
            f"{election_id:d}L AS election_id",
            "district_id",
            "party_id",
            "previous_share",
            f"least(greatest({intercept} + persistence * previous_share, 0), 100) AS predicted_share",
        )
    )
