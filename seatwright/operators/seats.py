"""Seat allocation by the Sainte-Laguë method, with overhang and levelling seats.

1. A party passes the *threshold* with a large enough second-vote share or enough districts won.
2. Each state's base seats go to those parties' highest quotients ``votes / (k - 0.5)``.
3. In each state a party is guaranteed the greater of those seats and its districts won. The sum
   over all states is its *minimum*.
4. The national *divisor* is the highest number of votes per seat at which every party gets its
   minimum, and each party gets ``votes / divisor`` seats. This step adds the levelling seats.
5. Each party's seats are allocated to its states by quotients again, never below districts won.

Step 1 builds a *worksheet* with one row per election, scenario and party. The few qualified parties
are then collected into one row per election, and the remaining steps run as array expressions.
Array sizes depend on states and seats, never on the number of votes or of unknown party ids. If the
standings are partitioned by election, all steps run in a single stage.

Computed arrays are exploded with outer generators, because Spark infers no filter ahead of those
and so does not evaluate the arrays twice.
"""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwright.functions.arithmetic import (
    exact_ratio_sort_key,
    divide_half_up,
    cast_to_wide_type,
)
from seatwright.rules import Rules

_SCENARIO_COLUMNS = ["election_id", "scenario", "rules"]
_ELECTION_WINDOW = "PARTITION BY election_id, scenario"
_STATE_PARTY_KEY = ["election_id", "state_id", "party_id"]


def _array_sum_sql(array: str, term: str) -> str:
    """Return SQL that sums ``term`` over each element, named ``cell``, of an array."""
    return f"aggregate({array}, 0L, (so_far, cell) -> so_far + {term})"


def _guaranteed_seats_sql(seats: str, mandates: str) -> str:
    return f"if({seats} > 0 OR rules.count_zero_seat_mandates, greatest({seats}, {mandates}), 0)"


def _quotient_sql(votes: str, seats: str, *tie_breakers: str) -> str:
    """Return SQL for the highest divisor at which ``votes`` yields ``seats``, as a sortable struct."""
    votes, seats = f"2 * {votes}", f"2L * {seats} - 1"
    fields = (
        f"{exact_ratio_sort_key(votes, seats)} ratio",
        *tie_breakers,
        f"{votes} votes",
        f"{seats} seats",
    )
    return f"struct({', '.join(fields)})"


def _ranked_quotients_sql(cells: str, first_seat: str, last_seat: str) -> str:
    """Return SQL for each ``cell``'s quotients ``first_seat`` to ``last_seat``, in allocation order."""
    quotient = _quotient_sql(
        "cell.votes", "k", "~cell.state_id AS precedence", "cell.state_id"
    )
    quotients = f"transform({cells}, cell -> transform(sequence({first_seat}, {last_seat}), k -> {quotient}))"
    return f"sort_array(flatten({quotients}), false)"


def expand_scenarios(standings: DataFrame, scenarios: Mapping[str, Rules]) -> DataFrame:
    """Replicate the standings for each named rule set, so one query plan allocates all scenarios."""

    def build_scenario_struct(name: str, rules: Rules) -> Column:
        fields = ", ".join(
            f"{value} AS {field}" for field, value in asdict(rules).items()
        )
        return F.struct(
            F.lit(name).alias("scenario"), F.expr(f"struct({fields}) AS rules")
        )

    return standings.select(
        "*",
        F.inline(F.array(*map(build_scenario_struct, scenarios, scenarios.values()))),
    )


def build_worksheet(
    scenario_standings: DataFrame, states: DataFrame, parties: DataFrame
) -> DataFrame:
    """Compute each party's national totals and qualification flags per scenario (step 1).

    For a party that passes the threshold, ``cells`` holds its votes and districts won per state.
    """
    cell_struct = "struct(state_id, base_seats, votes, mandates)"
    return (
        scenario_standings.join(
            states.select("state_id", "base_seats"), "state_id", "left"
        )
        .groupBy(*_SCENARIO_COLUMNS, "party_id")
        .agg(
            F.expr("sum(votes) AS national_votes"),
            F.expr("sum(mandates) AS national_mandates"),
            F.expr(
                f"collect_list({cell_struct}) FILTER (WHERE state_id IS NOT NULL) AS by_state"
            ),
        )
        .join(parties.select("party_id", "is_minority"), "party_id", "left")
        .selectExpr(
            "*",
            f"""national_votes > 0 AND 100 * national_votes
                >= rules.threshold_percent * sum(national_votes) OVER ({_ELECTION_WINDOW}) AS by_share""",
            "national_mandates >= rules.threshold_mandates AS by_mandates",
            "national_votes > 0 AND is_minority IS TRUE AS by_minority",
        )
        .filter("party_id IS NOT NULL")
        .selectExpr(
            "*",
            "by_share OR by_mandates OR by_minority AS is_qualified",
            """if(by_share OR by_mandates OR (by_minority AND rules.seat_minorities),
                  by_state, array()) AS cells""",
        )
    )


def _allocate_base_seats(worksheet: DataFrame) -> DataFrame:
    """Return one row per election, with proportional ``seats`` in the cells of ``parties`` (step 2).

    A state's divisor is the quotient that wins its last base seat. A party gets a seat for each
    quotient at or above that divisor, so every party tied for the last seat gets one.
    """
    eligible_cells = (
        "filter(flatten(parties.cells), cell -> cell.votes > 0 AND cell.base_seats > 0)"
    )
    states = f"array_distinct(transform({eligible_cells}, cell -> struct(cell.state_id, cell.base_seats)))"
    state_cells = f"filter({eligible_cells}, rival -> rival.state_id = state.state_id)"
    cutoff_quotient = f"{_ranked_quotients_sql(state_cells, '1', 'state.base_seats')}[state.base_seats - 1]"
    state_divisors = f"map_from_entries(transform({states}, state -> struct(state.state_id, {cutoff_quotient})))"

    divisor = "prices[cell.state_id]"
    uncapped_seats = f"(2 * cell.votes * {divisor}.seats div {divisor}.votes + 1) div 2"
    seats = f"if({divisor} IS NULL, 0, least({uncapped_seats}, cell.base_seats))"
    cell_struct = f"struct(cell.state_id, cell.votes, cell.mandates, {seats} AS seats)"
    party_fields = f"party.party_id, party.national_votes, transform(party.cells, cell -> {cell_struct}) AS cells"
    # Wrapping the divisors in a generator evaluates them once instead of once per cell.
    return (
        worksheet.filter("is_qualified")
        .groupBy(_SCENARIO_COLUMNS)
        .agg(F.expr("collect_list(struct(party_id, national_votes, cells)) AS parties"))
        .selectExpr("*", f"explode(array({state_divisors})) AS prices")
        .selectExpr(
            *_SCENARIO_COLUMNS,
            f"transform(parties, party -> struct({party_fields})) AS parties",
        )
    )


def _find_divisor(worksheet: DataFrame) -> DataFrame:
    """Return each qualified party with votes, its minimum seats and the divisor (steps 3 and 4).

    The divisor is the fraction ``divisor_votes / divisor_seats``, based on the ``lowest`` quotient.
    """
    minimum_seats = _array_sum_sql(
        "party.cells", _guaranteed_seats_sql("cell.seats", "cell.mandates")
    )
    party_struct = f"struct(party.party_id, party.national_votes, party.cells, {minimum_seats} AS minimum_seats)"
    parties_with_votes = "filter(parties, party -> party.national_votes > 0)"
    quotient = _quotient_sql("party.national_votes", "party.minimum_seats")
    divisor_hundredths = divide_half_up("100 * lowest.votes", "lowest.seats")
    return (
        _allocate_base_seats(worksheet)
        .selectExpr(
            *_SCENARIO_COLUMNS,
            f"transform({parties_with_votes}, party -> {party_struct}) AS parties",
        )
        .selectExpr(
            "*",
            f"array_min(transform(parties, party -> if(party.minimum_seats > 0, {quotient}, NULL)))"
            " AS lowest",
            f"{_array_sum_sql('flatten(parties.cells)', 'cell.votes')} AS counted_votes",
        )
        .selectExpr(
            "* EXCEPT (parties)",
            "inline_outer(parties)",
            f"if(rules.exact_divisor, lowest.votes, {divisor_hundredths}) AS divisor_votes",
            "if(rules.exact_divisor, lowest.seats, 100) AS divisor_seats",
        )
    )


def _allocate_nationally(worksheet: DataFrame) -> DataFrame:
    """Compute ``national_seats`` (end of step 4), dropping elections without a positive divisor."""
    plain_seats = divide_half_up("national_votes * divisor_seats", "divisor_votes")
    half_of_seats = divide_half_up("counted_votes * divisor_seats", "2 * divisor_votes")
    has_majority = "2 * national_votes > counted_votes"
    majority_seats = (
        f"if({has_majority} AND rules.majority_guarantee, {half_of_seats} + 1, NULL)"
    )
    seats_struct = f"""struct({has_majority} AS has_majority, {plain_seats} AS plain_seats,
                       greatest({plain_seats}, {majority_seats}) AS national_seats)"""
    # Drop rows with a generator: predicate pushdown of a filter would duplicate the array expressions.
    inline_seats = f"inline(if(divisor_votes > 0, array({seats_struct}), NULL))"
    return _find_divisor(worksheet).selectExpr("*", inline_seats)


def _allocate_to_states(worksheet: DataFrame) -> DataFrame:
    """Allocate ``seats`` per state (step 5). A tie for a party's last seat goes to the lower state id.

    Rounding shifts at most one seat per state, and each district won shifts at most one more. A
    state's lower bound (``certain``) is therefore its proportional share of the party's seats after
    subtracting both allowances, and its upper bound (``reach``) is its share after adding the
    rounding allowance. Only the quotients between the bounds are ranked: a few hundred, regardless
    of the size of parliament.
    """
    cells_with_votes = "filter(cells, cell -> cell.votes > 0)"

    def seat_share_sql(seats: str) -> str:
        return f"({cast_to_wide_type('own.votes')} * ({seats})) div {_array_sum_sql('cells', 'cell.votes')}"

    lower_bound = seat_share_sql(
        f"national_seats - {_array_sum_sql('cells', 'cell.mandates + 1')}"
    )
    bounds_struct = f"""struct(own.state_id, own.votes, own.mandates,
                        greatest(own.mandates, {lower_bound}) AS certain,
                        {seat_share_sql("national_seats + size(cells)")} AS reach)"""
    last_seat = "greatest(cell.certain, cell.reach) + 1"
    ranked_quotients = _ranked_quotients_sql("margins", "cell.certain + 1", last_seat)
    awarded_state_ids = "slice(turns, 1, int(greatest(undecided, 0)))"
    return (
        _allocate_nationally(worksheet)
        .selectExpr(
            "*", f"transform({cells_with_votes}, own -> {bounds_struct}) AS margins"
        )
        .selectExpr(
            "*",
            f"national_seats - {_array_sum_sql('margins', 'cell.certain')} AS undecided",
            f"{ranked_quotients}.state_id AS turns",
        )
        .selectExpr("*", "inline_outer(margins)")
        .filter("state_id IS NOT NULL")
        .selectExpr(
            "*",
            f"certain + size(filter({awarded_state_ids}, turn -> turn = state_id)) AS seats",
            "undecided < 0 AS is_infeasible",
        )
    )


def _select_party_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr("election_id", "party_id", *columns)


def _explode_cells_with_votes(worksheet: DataFrame) -> DataFrame:
    return worksheet.selectExpr(*_SCENARIO_COLUMNS, "party_id", "inline(cells)").filter(
        "votes > 0"
    )


def get_qualified_parties(worksheet: DataFrame) -> DataFrame:
    """Return each party's national votes, districts won and qualification flags."""
    flag_columns = ["by_share", "by_mandates", "by_minority", "is_qualified"]
    return _select_party_columns(
        worksheet,
        "national_votes AS votes",
        "national_mandates AS mandates",
        *flag_columns,
    )


def get_state_party_votes(worksheet: DataFrame) -> DataFrame:
    """Return second votes per state for the parties that pass the threshold."""
    return _explode_cells_with_votes(worksheet).select(*_STATE_PARTY_KEY, "votes")


def rank_quotients(worksheet: DataFrame) -> DataFrame:
    """Rank the quotients within each state. Equal fractions share a rank."""
    rank_window = f"{_ELECTION_WINDOW}, state_id ORDER BY {exact_ratio_sort_key('votes', '2L * k - 1')} DESC"
    return (
        _explode_cells_with_votes(worksheet)
        .filter("base_seats > 0")
        .selectExpr("*", "explode(sequence(1, base_seats)) AS k")
        .selectExpr(
            *_STATE_PARTY_KEY,
            "k",
            "votes / (k - 0.5D) AS quotient",
            f"rank() OVER ({rank_window}) AS quotient_rank",
        )
    )


def proportional_seats(worksheet: DataFrame) -> DataFrame:
    """Compute proportional seats, districts won and guaranteed seats per state and party.

    Guaranteed seats are the greater of the first two. Rows with no guaranteed seats are dropped.
    """
    guaranteed_seats = (
        f"{_guaranteed_seats_sql('seats', 'mandates')} AS guaranteed_seats"
    )
    return (
        _allocate_base_seats(worksheet)
        .selectExpr(*_SCENARIO_COLUMNS, "inline_outer(parties)")
        .selectExpr("*", "inline(cells)")
        .selectExpr(*_STATE_PARTY_KEY, "seats", "mandates", guaranteed_seats)
        .filter("guaranteed_seats > 0")
    )


def compute_national_divisor(worksheet: DataFrame) -> DataFrame:
    """Compute the national divisor, each party's minimum and the highest divisor that meets it."""
    return _select_party_columns(
        _find_divisor(worksheet).filter("minimum_seats > 0"),
        "national_votes AS votes",
        "minimum_seats",
        "national_votes / (minimum_seats - 0.5D) AS votes_per_seat",
        "divisor_votes / divisor_seats AS divisor",
        f"{_quotient_sql('national_votes', 'minimum_seats')}.ratio = lowest.ratio AS sets_divisor",
    )


def party_seats(worksheet: DataFrame) -> DataFrame:
    """Compute each qualified party's seats, dropping elections without a positive divisor."""
    return _select_party_columns(
        _allocate_nationally(worksheet),
        "national_votes AS votes",
        "national_seats AS seats",
        "divisor_votes / divisor_seats AS divisor",
    )


def compute_majority_seats(worksheet: DataFrame) -> DataFrame:
    """Compute each qualified party's seats before and after any majority clause in the rules."""
    return _select_party_columns(
        _allocate_nationally(worksheet),
        "national_votes AS votes",
        "counted_votes",
        "has_majority",
        "plain_seats",
        "national_seats AS seats",
    )


def compute_state_party_seats(worksheet: DataFrame) -> DataFrame:
    """Compute the final seats per state and party.

    A party that won more districts than it has seats keeps them all and is flagged ``is_infeasible``.
    """
    state_allocation = _allocate_to_states(worksheet)
    return state_allocation.select(
        *_STATE_PARTY_KEY, "votes", "mandates", "seats", "is_infeasible"
    )


def compute_party_divisors(worksheet: DataFrame) -> DataFrame:
    """Compute the divisor range in which each party's rounded state shares sum to its national seats.

    The range runs from the highest losing quotient (exclusive) to the lowest winning quotient
    (inclusive), so no search is needed. No divisor exists if the two are equal (``tied``), or if
    the party won more districts than it has seats (``infeasible``).
    """
    quotients = {
        "missed": F.expr(exact_ratio_sort_key("2 * votes", "2 * seats + 1")),
        "seated": F.expr(
            exact_ratio_sort_key(
                "2 * votes", "if(seats > mandates, 2 * seats - 1, NULL)"
            )
        ),
    }
    status = """CASE WHEN is_infeasible THEN 'infeasible'
                     WHEN max(missed) = min(seated) THEN 'tied' ELSE 'found' END AS status"""
    return (
        _allocate_to_states(worksheet)
        .withColumns(quotients)
        .groupBy("election_id", "party_id", "national_seats", "is_infeasible")
        .agg(
            F.expr(status),
            F.expr("max(votes / (seats + 0.5D)) AS low"),
            F.expr("min(if(seats > mandates, votes / (seats - 0.5D), NULL)) AS high"),
        )
        .selectExpr(
            "election_id",
            "party_id",
            "national_seats AS seats",
            "status",
            "if(status = 'found', low, NULL) AS divisor_low",
            "if(status = 'found', high, NULL) AS divisor_high",
            "if(status = 'found', coalesce((low + high) / 2, 2 * low), NULL) AS divisor",
        )
    )


def compare_rules(worksheet: DataFrame, baseline: str) -> DataFrame:
    """Return every scenario's allocation, with each party's seat change relative to ``baseline``."""
    allocations = _allocate_nationally(worksheet).withColumnRenamed(
        "national_seats", "seats"
    )
    baseline_seats = (
        "sum(if(is_baseline, seats, 0)) OVER (PARTITION BY election_id, party_id)"
    )
    return allocations.withColumn(
        "is_baseline", F.col("scenario") == baseline
    ).selectExpr(
        "scenario AS rule_variant",
        "election_id",
        "party_id",
        "minimum_seats",
        "seats",
        f"seats - {baseline_seats} AS seat_change",
        f"sum(seats) OVER ({_ELECTION_WINDOW}) AS total_seats",
    )


def compute_seat_changes(worksheet: DataFrame) -> DataFrame:
    """Compare votes and seats in scenarios ``before`` and ``after`` for parties seated in either.

    The worksheet is read twice, because a party also has votes in scenarios where it doesn't qualify.
    """
    agg_exprs = [
        f"coalesce(max(national_{name}) FILTER (WHERE scenario = '{scenario}'), 0) AS {name}_{scenario}"
        for name in ("votes", "seats")
        for scenario in ("before", "after")
    ]
    return (
        _select_party_columns(
            _allocate_nationally(worksheet), "scenario", "national_seats"
        )
        .unionByName(
            _select_party_columns(worksheet, "scenario", "national_votes"),
            allowMissingColumns=True,
        )
        .groupBy("election_id", "party_id")
        .agg(*map(F.expr, agg_exprs), F.expr("count(national_seats) > 0 AS is_seated"))
        .filter("is_seated")
        .selectExpr("* EXCEPT (is_seated)", "seats_after - seats_before AS seat_change")
    )
