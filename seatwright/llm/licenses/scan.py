"""Find licence notices and SPDX tags in one Aho-Corasick pass per text, without a shuffle."""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple, TypeVar

import ahocorasick
from pyspark.sql import DataFrame

from seatwright.llm.licenses.catalog import (
    EXCEPTION_OPENNESS,
    LICENSES,
    ALL_RIGHTS_RESERVED,
    UNRECOGNIZED,
    DEFAULT_OPENNESS,
    License,
)
from seatwright.llm.licenses.expressions import evaluate, license_names, to_postfix
from seatwright.llm.support.batches import annotate
from seatwright.llm.support.texts import Texts

T = TypeVar("T")

SCAN_COLUMNS = (
    "n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "licenses array<string>, openness double"
)

_SPDX_TAG = "spdx license identifier"

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")
_COLON = re.compile(r"[ \t]*:")


class _Match(NamedTuple):
    word: int
    end_word: int
    phrase: str
    license: License | None


def _join_and_pad_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces so that phrases match only on word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _lookup_longest_prefix(table: Mapping[str, T], identifier: str, default: T) -> T:
    """Return the value for the longest matching hyphen-delimited prefix, or ``default``."""
    parts = identifier.rstrip("+").split("-", 8)
    prefixes = ("-".join(parts[:length]) for length in range(len(parts), 0, -1))
    return next((table[prefix] for prefix in prefixes if prefix in table), default)


def _drop_nested_matches(matches: Sequence[_Match]) -> Iterator[_Match]:
    """Yield the matches that are not contained in a longer match."""
    max_end_word = 0
    for match in sorted(matches, key=lambda match: (match.word, -match.end_word)):
        if match.end_word > max_end_word:
            max_end_word = match.end_word
            yield match


class _Scanner:
    def __init__(self, licenses: Sequence[License]):
        self._identified = {
            name: entry for entry in licenses for name in entry.identifiers
        }
        self._automaton = ahocorasick.Automaton()
        phrases = {phrase: entry for entry in licenses for phrase in entry.phrases}
        for phrase, entry in {**phrases, _SPDX_TAG: None}.items():
            words = phrase.encode().translate(_WORD_BYTES).split()
            self._automaton.add_word(
                _join_and_pad_words(words), (len(words), phrase, entry)
            )
        self._automaton.make_automaton()

    def __call__(self, texts: Texts) -> dict:
        columns = zip(*(self._scan(texts[index]) for index in range(len(texts))))
        return dict(zip(["n_words", "notices", "licenses", "openness"], columns))

    def _matches(self, words: list[bytes]) -> Iterator[_Match]:
        padded_text = _join_and_pad_words(words)
        position = 0
        end_word = 0
        for end, (length, phrase, entry) in self._automaton.iter(padded_text):
            end_word += padded_text.count(" ", position, end)
            position = end
            yield _Match(end_word - length, end_word, phrase, entry)

    def _license(self, identifier: str) -> License:
        return _lookup_longest_prefix(self._identified, identifier, UNRECOGNIZED)

    def _read_tags(
        self, text: bytes, tags: list[_Match]
    ) -> Iterator[tuple[list[License], float]]:
        """Parse each SPDX tag and yield its licences and the openness of its expression."""
        word_ends = [word.end() for word in _WORD.finditer(text.translate(_WORD_BYTES))]
        lowered = text.lower().decode("latin-1")
        for colon in filter(
            None, (_COLON.match(lowered, word_ends[t.end_word - 1]) for t in tags)
        ):
            postfix = to_postfix(lowered, colon.end()) or [UNRECOGNIZED.label]
            openness = evaluate(
                postfix,
                of_license=lambda name: self._license(name).openness,
                of_exception=lambda name: _lookup_longest_prefix(
                    EXCEPTION_OPENNESS, name, 0.0
                ),
            )
            yield [self._license(name) for name in license_names(postfix)], openness

    def _scan(self, text: bytes) -> tuple:
        words = text.translate(_WORD_BYTES).split()
        matches = list(self._matches(words))
        notices = [match for match in matches if match.license]
        tags = [match for match in matches if not match.license]
        parsed_tags = list(self._read_tags(text, tags)) if tags else []

        notice_licenses = [match.license for match in _drop_nested_matches(notices)]
        effective_licenses = [
            entry for entry in notice_licenses if entry.label != ALL_RIGHTS_RESERVED
        ] or notice_licenses
        scores = [openness for _, openness in parsed_tags] or [
            entry.openness for entry in effective_licenses
        ]
        all_licenses = [match.license for match in notices] + [
            e for entries, _ in parsed_tags for e in entries
        ]
        return (
            len(words),
            sorted(
                (match.word, match.phrase, match.license.label) for match in notices
            ),
            sorted({entry.label for entry in all_licenses}),
            min(scores, default=DEFAULT_OPENNESS),
        )


def scan_licenses(docs: DataFrame, licenses: Sequence[License] = LICENSES) -> DataFrame:
    """Scan the full text of each document and add licence metadata columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    - ``n_words``: the number of words in the text.
    - ``notices``: every phrase match, with the index of its first ``word``, the ``phrase`` and its
      ``label``. Overlapping matches are all included.
    - ``licenses``: the distinct, sorted labels of notices and ``SPDX-License-Identifier:`` tags.
    - ``openness``: the score, from 0 to 1, of the most restrictive tag expression. Falls back to
      the most restrictive notice not contained in a longer one, then to 0.5 if there are none.

    Malformed expressions and unknown identifiers are labelled ``unrecognized``. Null and empty
    texts have no words or notices. Rows are scanned independently, so duplicates are preserved and
    empty input produces empty output.
    """
    return annotate(docs, SCAN_COLUMNS, lambda: _Scanner(licenses))
