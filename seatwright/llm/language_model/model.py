"""Data structures for a trained n-gram model and for encoding texts as word IDs."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np

from seatwright.llm.language_model.hash_arrays import HashTableLayout, MappedHashTable
from seatwright.llm.support.arrays import lengths_to_offsets, concat_ranges
from seatwright.llm.support.texts import Texts, hash_strings

# Word IDs of the start-of-text padding and the first vocabulary word. Unknown words have ID 0.
BEGIN, FIRST_WORD = 1, 2

# Statistics per n-gram: its count (below the highest order, its number of distinct predecessors),
# the sum of such counts over the words that follow it, and how many of those are 1, 2, or 3+.
COUNT_COLUMNS = ("count", "total", "once", "twice", "often")

# End-of-text sentinel. A newline can never be a word.
_END_TOKEN = b"\n"


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model whose arrays are stored in ``folder``.

    Attributes:
        vocabulary: Each token's frequency in the training texts, and its word ID.
        grams: One table of ``COUNT_COLUMNS`` per n-gram order, starting with unigrams.
        discounts: Per-order discounts for counts of 1, 2, and 3 or more.
        empty_context: The last four ``COUNT_COLUMNS`` of the empty n-gram.
        tokens: Number of training tokens.
        distinct_tokens: Vocabulary size.
    """

    folder: str
    vocabulary: HashTableLayout
    grams: list[HashTableLayout]
    discounts: list[list[float]]
    empty_context: list[int]
    tokens: int
    distinct_tokens: int

    def to_json(self) -> str:
        """Serialize to JSON, omitting ``folder`` so that the model can be moved."""
        return json.dumps(
            {name: value for name, value in asdict(self).items() if name != "folder"}
        )

    @classmethod
    def from_json(cls, folder: str, json_str: str) -> NgramModel:
        """Deserialize a model from the output of ``to_json``."""
        state = json.loads(json_str)
        vocabulary = HashTableLayout(**state.pop("vocabulary"))
        return cls(
            folder,
            vocabulary,
            [HashTableLayout(**t) for t in state.pop("grams")],
            **state,
        )


@dataclass(frozen=True)
class Tokens:
    """Each text's ASCII-lowercased words plus an end token, as ``codes`` indexing ``hashes``."""

    hashes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Tokens:
        """Tokenize texts on ASCII whitespace."""
        words = texts.lower_ascii().words()
        codes = np.insert(words.codes, words.offsets[1:], len(words.spellings))
        hashes = np.append(words.spelling_hashes, hash_strings([_END_TOKEN]))
        return cls(hashes, codes, lengths_to_offsets(words.counts() + 1))

    def numbered(
        self, vocabulary: MappedHashTable, order: int
    ) -> tuple[np.ndarray, ...]:
        """Return word IDs left-padded per text, token positions in them, and token frequencies."""
        rows = vocabulary.look_up(self.hashes)
        lengths = np.diff(self.offsets)
        padded_offsets = lengths_to_offsets(lengths + order - 1)
        positions = concat_ranges(padded_offsets[:-1] + order - 1, lengths)
        word_ids = np.full(padded_offsets[-1], BEGIN)
        word_ids[positions] = rows[self.codes, 1]
        return word_ids, positions, rows[self.codes, 0]
