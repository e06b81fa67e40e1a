"""Synthetic election tables for tests. All people, addresses and tokens are fictitious."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatwright.schemas import TABLE_SCHEMAS

SHEET_PARTIES = ["amber", "blue", "cyan", "ökorat süd", "dr. no", "absent"]
SHEET_COUNT_COLUMNS = ["voters", "voted"] + [
    f"{prefix}{suffix}"
    for suffix in ("_s1", "_s2")
    for prefix in ["invalid", "valid", "others", *SHEET_PARTIES]
]
SHEET_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("sheet_id", "election_id", "district_id")]
    + [(name, pa.string()) for name in [*SHEET_COUNT_COLUMNS, "amber_s1_prev"]]
)

# Synthetic strings designed to catch quoting, escaping and trimming bugs.
EDGE_CASE_STRINGS = [
    "plain",
    " outer spaces ",
    "comma, semicolon; dash –",
    '"quoted" in ""part"',
    "it's",
    "tab\there",
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\n",
    "back\\slash\\",
    "\\N",
    "\\\\n\\t",
    "\nb\nn",
    "#hash",
    "Özil",
    "O\N{COMBINING DIAERESIS}zil",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "\N{GRINNING FACE}",
    "null",
    "x" * 200,
]
MALFORMED_NUMBERS = ["-1", "+2", "1.0", "1 2", "3\n", "\t4", "٣", "n/a", "1234567890"]


def polling_timestamp(offset_minutes: int) -> datetime:
    """Return the timestamp ``offset_minutes`` after 06:00 UTC on polling day."""
    return datetime(2024, 4, 14, 6, tzinfo=timezone.utc) + timedelta(
        minutes=offset_minutes
    )


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build a base table from tuples in column order, or from dicts (missing columns are null)."""
    if table_name == "result_sheets":
        schema = SHEET_SCHEMA
    else:
        schema = to_arrow_schema(
            StructType.fromDDL(TABLE_SCHEMAS[table_name]).toNullable()
        )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all base tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in [*TABLE_SCHEMAS, "result_sheets"]:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_votes(
    kind: str, election: int, district: int, counts: dict, is_invalid=False
) -> list:
    """Build ``votes`` rows with the given number of votes for each choice."""
    return [
        (
            0,
            kind,
            election,
            district,
            *((choice, None) if kind == "first" else (None, choice)),
        )
        + (is_invalid,)
        for choice, count in counts.items()
        for _ in range(count)
    ]


def make_nomination(
    election: int, district: int, candidate: int, party: int | None, **overrides
) -> dict:
    """Build a ``nominations`` row."""
    return {
        "nomination_id": election * 1_000_000 + (district or 0) * 1_000 + candidate,
        "election_id": election,
        "candidate_id": candidate,
        "first_name": f"First{candidate}",
        "last_name": f"Last{candidate}",
        "birth_year": 1970,
        "party_id": party,
        "district_id": district,
        **overrides,
    }


def voter(
    voter_id: int, district: int = 1, first: int = 1, last=None, last_voted=None
) -> tuple:
    """Build a ``voters`` row."""
    person = ("Ann", f"Voter{voter_id}", date(1980, 1, 1), "1 Test Lane", "f")
    return (voter_id, *person, district, first, last, last_voted)


# Three elections in two states with two districts each. In every election, Amber and Blue have a
# party list in the first state and a candidate with ID ``10 * district + party`` in each district.
SMALL_COUNTRY = {
    "elections": [(election, date(2000 + election, 9, 1)) for election in (1, 2, 3)],
    "states": [(1, "NO", "North", 5), (2, "SO", "South", 5)],
    "districts": [(1, "One", 1), (2, "Two", 1), (3, "Three", 2), (4, "Four", 2)],
    "parties": [
        (0, "(unassigned)", False, None),
        (1, "Amber", None, 1),
        (2, "Blue", None, 2),
    ],
    "nominations": [
        make_nomination(election, district, 10 * district + party, party)
        | {"list_state_id": 1, "list_position": district}
        for election in (1, 2, 3)
        for district in (1, 2, 3, 4)
        for party in (1, 2)
    ],
}


class EdgeCaseCountry:
    """Generate many small elections covering combinations of ties, gaps, nulls and unknown IDs."""

    ELECTIONS = [election for election in range(1, 41) if election != 7]
    DISTRICTS = [-3, 1, 2, 3, 4, 5, 6, 7, 8]
    PARTIES = [1, 1, 1, 2, 2, 3, 4, 5, 6, 0, 99, None]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.voter_ids = [*range(-20, 400), 2**62, -(2**62), 10**10]
        self.token_texts = [
            "",
            "tab\t",
            " lead",
            "y" * 130,
            *(f"token-{n}" for n in range(150)),
        ]

    def election(self) -> int | None:
        return self.pick([2, 3, 3, 3, 4, 4, 7, None])

    def district(self) -> int | None:
        return self.pick([*self.DISTRICTS, 77, None])

    def number(self) -> str | None:
        value = self.random.randrange(12)
        edge_cases = [
            None,
            "",
            "  ",
            f" {value} ",
            f"00{value}",
            self.pick(MALFORMED_NUMBERS),
        ]
        return self.pick(edge_cases) if self.random.random() < 0.15 else str(value)

    def nominations(self) -> list:
        rows = []
        for election in range(1, 41):
            for district in [*self.DISTRICTS, 77, *[None] * 4]:
                for candidate in self.random.sample(
                    range(1, 40), self.pick([0, 2, 3, 4, 5])
                ):
                    last_name = EDGE_CASE_STRINGS[candidate % len(EDGE_CASE_STRINGS)]
                    list_entry = self.pick([1, 2, 3, 4, 9, None]), self.pick(
                        [1, 2, 2, 5, 8, None]
                    )
                    person = (candidate, self.pick(["Ann", "ann"]), last_name, 1970)
                    party = self.pick(self.PARTIES)
                    rows.append(
                        (len(rows), election, *person, party, district, *list_entry)
                    )
        return rows

    def votes(self, candidates_by_contest: dict) -> list:
        rows = []
        for election in [*range(1, 39), None]:
            mean_votes = self.pick([1, 2, 4, 12, 40])
            party_skew = self.pick([0, 0, 20])
            for district in [*self.DISTRICTS, 77, None]:
                candidates = candidates_by_contest.get((election, district), []) * 3 + [
                    0,
                    555,
                    None,
                ]
                for _ in range(self.random.randrange(2 * mean_votes + 1)):
                    kind = self.pick(["first", "second"] * 8 + ["First", "third"])
                    choices = self.pick(candidates), self.pick(
                        self.PARTIES + [2] * party_skew
                    )
                    is_invalid = self.random.random() < 0.1
                    vote = (self.random.randrange(999), kind, election, district)
                    rows += [(*vote, *choices, is_invalid)] * self.pick([1, 1, 1, 2])
        return rows

    def person(self) -> dict:
        birth_date = self.pick([date(1980, 2, 29), date(1500, 1, 1), date(999, 12, 31)])
        texts = self.random.choices([*EDGE_CASE_STRINGS, ""], k=3)
        text_fields = dict(zip(["first_name", "last_name", "address"], texts))
        return {
            **text_fields,
            "birth_date": birth_date,
            "gender": self.pick(["f", "m", "", "xx"]),
        }

    def voters(self) -> list:
        persons = [self.person() for _ in self.voter_ids]
        return [
            self.pick(persons)
            | {
                "voter_id": voter_id,
                "district_id": self.pick([*self.DISTRICTS, 1, 1, 1, 77]),
                "first_election": self.pick([0, 1, 1, 1, 3, 4, 50]),
                "last_election": self.pick([None, None, None, 2, 3, 4, 99]),
                "last_voted": self.pick([None, None, 1, 2, 3, 7]),
            }
            for voter_id in self.voter_ids
        ]

    def tokens(self) -> list:
        texts = self.token_texts + self.random.sample(self.token_texts, 30)
        rows = {
            (
                self.pick([text, text.ljust(128)]),
                self.election() or 3,
                self.district() or 1,
            )
            for text in texts
        }
        return sorted(rows)

    def delivered(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 10) + rows[:1] * 50
        return self.random.sample(rows, len(rows))

    def submissions(self, tokens: list, candidates_by_contest: dict) -> list:
        rows = []
        for submission_id in range(500):
            text, *contest_key = (
                tokens[40] if submission_id % 3 == 0 else self.pick(tokens)
            )
            token = self.pick(
                [text] * 9 + [text.rstrip(" ") + " ", " " + text, "forged", None]
            )
            choices = self.pick(
                candidates_by_contest.get(tuple(contest_key), []) + [None]
            ), self.pick(self.PARTIES)
            flags = self.random.choices([True, False, None], k=2)
            rows.append(
                (
                    submission_id,
                    polling_timestamp(self.random.randrange(90)),
                    token,
                    *choices,
                    *flags,
                )
            )
        return self.delivered(rows)

    def desk_requests(self) -> list:
        rows = []
        for request_id in range(1200):
            kind = self.pick(
                ["checkin"] * 4 + ["enroll", "enroll", "tokens", "Checkin"]
            )
            unknown_id = self.pick([None, *range(1000, 1040)])
            registered_ids = self.pick(self.voter_ids), self.pick(self.voter_ids)
            voter_id = self.pick([5, 6, *registered_ids, unknown_id])
            person = self.pick(
                [self.person()] * 6 + [self.person() | {"address": None}, None]
            )
            count = self.pick([None, -1, 0, 1, 3])
            request = (
                request_id,
                polling_timestamp(self.random.randrange(200)),
                kind,
                self.election(),
                voter_id,
            )
            rows.append((*request, self.district(), count, person))
        return self.delivered(rows)

    def result_sheets(self) -> list:
        return [
            {name: self.number() for name in SHEET_SCHEMA.names}
            | {"sheet_id": sheet_id, "district_id": self.district()}
            | {"election_id": self.pick([1, 2, 3, 5, 7, 8])}
            for sheet_id in range(120)
        ]

    def candidate_file(self) -> list:
        rows = [
            (
                self.pick(["a.csv", "b.csv", "c.csv", "d.csv"]),
                self.pick([*EDGE_CASE_STRINGS, "", None]),
                self.pick(["Ann"] * 6 + ["ann", "Bo", " ", "", None]),
                self.pick(
                    ["1970"] * 6 + [" 01970", "1971", "", self.pick(MALFORMED_NUMBERS)]
                ),
                self.pick(
                    ["2003-09-01"] * 9
                    + ["2004-09-01", "2003-9-1", "2007-09-01", "", None]
                ),
                self.pick([1, 2, 77, None, None]),
                self.pick(
                    ["Amber", "AMBER", "Amber ", "", None, self.pick(EDGE_CASE_STRINGS)]
                ),
                self.pick(["AA", "AA", "BB", "BB", "aa", " AA", "", None]),
                self.number(),
            )
            for _ in range(600)
        ]
        return self.delivered(rows)

    def tables(self) -> dict[str, list]:
        nominations = self.nominations()
        tokens = self.tokens()
        candidates_by_contest = {}
        for _, election, candidate, *_, district, _, _ in nominations:
            candidates_by_contest.setdefault((election, district), []).append(candidate)
        district_names = self.random.sample(
            [*EDGE_CASE_STRINGS, ""], len(self.DISTRICTS)
        )
        return {
            "elections": [
                (election_id, date(2000 + election_id, 9, 1))
                for election_id in self.ELECTIONS
            ],
            "states": [(1, "AA", "Über", 7), (2, "BB", "Twin", 2), (3, "CC", "Twin", 1)]
            + [(4, "DD", " No seats", 0)],
            "districts": list(
                zip(self.DISTRICTS, district_names, [1, 1, 1, 2, 2, 3, 3, 4, 9])
            ),
            "parties": [
                (0, "(unassigned)", False, None),
                (1, "Amber", None, 2),
                (2, "Blue", False, 1),
                (3, "BLUE", None, 1),
                (4, "Ökorat Süd", True, None),
                (5, "Dr. No", True, 3),
                (6, 'The "\\" List', None, 4),
                (8, "Cyan", True, 5),
            ],
            "nominations": nominations,
            "votes": self.votes(candidates_by_contest),
            "voters": self.voters(),
            "tokens": tokens,
            "submissions": self.submissions(tokens, candidates_by_contest),
            "desk_requests": self.desk_requests(),
            "result_sheets": self.result_sheets(),
            "candidate_file": self.candidate_file(),
        }
