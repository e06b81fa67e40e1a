"""Configurable electoral rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Qualification thresholds and flags for differing interpretations of the electoral law.

    Attributes:
        threshold_percent: Percentage of all valid second votes a party needs to qualify.
        threshold_mandates: Number of district wins that qualifies a party regardless of share.
        exact_divisor: Leave the national divisor unrounded. Rounding to two decimals can leave
            the party that determined it one seat below its minimum.
        count_zero_seat_mandates: Count a party's district winners towards its minimum and its
            overhang even in states where its second votes earn no seat.
        seat_minorities: Include minority parties in the state allocation so they get list members.
            Otherwise they only receive a national seat count.
        majority_guarantee: Guarantee that a party with over half of the qualified parties' votes
            gets over half of their seats.
        include_independents: Include district winners without a party in the member list, the
            district overview and the first-vote map.
        inclusive_last_election: Admit voters in the last election of their eligibility period.
            They count as eligible in that election regardless of this flag.
    """

    threshold_percent: int = 5
    threshold_mandates: int = 3
    exact_divisor: bool = False
    count_zero_seat_mandates: bool = False
    seat_minorities: bool = False
    majority_guarantee: bool = False
    include_independents: bool = False
    inclusive_last_election: bool = False


STANDARD_RULES = Rules()
