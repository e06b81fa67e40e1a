"""Align two tokenizations of each text using as-of merges on byte offsets.

Two tokens overlap if and only if one starts inside the other. An as-of merge by document finds the
token on the other side that contains each token's start, so merging both ways yields all links.
A group ends where two linked tokens end at the same byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seatwright.llm.support.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from seatwright.llm.support.batches import annotate
from seatwright.llm.support.texts import Texts
from seatwright.llm.support.tokenizing import Encoder, SharedTokenizer

COLUMNS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "links": "array<struct<a: int, b: int>>",
    "groups": "string",
    "id_pairs": "array<struct<id_a: int, id_b: int, links: int>>",
}

_SEPARATORS = ",", "|", ";", ""


@dataclass(frozen=True)
class _TokenTable:
    """One tokenizer's output, with a row per token: ``document``, ``start`` and ``token`` index."""

    starts: pd.DataFrame
    ends: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


def _tokenize(texts: Texts, encoders: Sequence[Encoder]) -> list[_TokenTable]:
    """Tokenize space-prefixed texts, keeping those that every encoder round-trips exactly."""
    offsets = texts.offsets + np.arange(len(texts) + 1)
    prefixed = Texts(np.insert(texts.data, texts.offsets[:-1], ord(" ")), offsets)
    is_aligned = np.diff(texts.offsets) > 0
    encoded = []
    for encoder in encoders:
        tokens = encoder.encode(prefixed)
        token_bytes = Texts.of(encoder.spellings.take(tokens.ids))
        decoded = Texts(token_bytes.data, token_bytes.offsets[tokens.offsets])
        is_aligned &= pc.equal(decoded.to_arrow(), prefixed.to_arrow()).to_numpy(False)
        encoded.append((tokens, np.diff(token_bytes.offsets)))

    tables = []
    for tokens, byte_lengths in encoded:
        counts = np.diff(tokens.offsets)
        keep_mask = np.repeat(is_aligned, counts)
        offsets = lengths_to_offsets(counts * is_aligned)
        byte_offsets = lengths_to_offsets(byte_lengths[keep_mask])
        starts = {
            "document": offsets_to_segment_ids(offsets),
            "start": byte_offsets[:-1],
        }
        starts = pd.DataFrame(starts | {"token": np.arange(offsets[-1])}, copy=False)
        tables.append(
            _TokenTable(starts, byte_offsets[1:], tokens.ids[keep_mask], offsets)
        )
    return tables


def _find_covering_tokens(source: _TokenTable, target: _TokenTable) -> np.ndarray:
    """Return the index of the target token that contains each source token's first byte."""
    source_starts = source.starts[["document", "start"]]
    return pd.merge_asof(source_starts, target.starts, on="start", by="document")[
        "token"
    ].to_numpy(np.int64)


def _build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    columns = [column.astype(np.int32) for column in fields.values()]
    return list_array(offsets, pa.StructArray.from_arrays(columns, list(fields)))


class _Alignment:
    """Token alignment for a batch of texts, with one method per entry in ``COLUMNS``."""

    def __init__(self, a: _TokenTable, b: _TokenTable):
        self._a, self._b = a, b
        links_from_a = np.arange(len(a.ids)) << 32 | _find_covering_tokens(a, b)
        links_from_b = _find_covering_tokens(b, a) << 32 | np.arange(len(b.ids))
        sorted_links = np.sort(
            np.concatenate([links_from_a, links_from_b]), kind="stable"
        )
        links = sorted_links[run_offsets(sorted_links)[:-1]]
        self._link_a = links >> 32
        self._link_b = links & 0xFFFFFFFF
        self._link_offsets = np.searchsorted(self._link_a, a.offsets)

        is_group_end = a.ends[self._link_a] == b.ends[self._link_b]
        self._last_a, self._last_b = (
            self._link_a[is_group_end],
            self._link_b[is_group_end],
        )
        self._group_offsets = np.searchsorted(self._last_a, a.offsets)

    def n_a(self) -> np.ndarray:
        return np.diff(self._a.offsets)

    def n_b(self) -> np.ndarray:
        return np.diff(self._b.offsets)

    def n_groups(self) -> np.ndarray:
        return np.diff(self._group_offsets)

    def n_links(self) -> np.ndarray:
        return np.diff(self._link_offsets)

    def ids_a(self) -> pa.Array:
        return list_array(self._a.offsets, self._a.ids)

    def ids_b(self) -> pa.Array:
        return list_array(self._b.offsets, self._b.ids)

    def links(self) -> pa.Array:
        doc_indices = offsets_to_segment_ids(self._link_offsets)
        a = self._link_a - self._a.offsets[doc_indices]
        b = self._link_b - self._b.offsets[doc_indices]
        return _build_struct_lists(self._link_offsets, a=a, b=b)

    def groups(self) -> pa.Array:
        run_lengths = np.diff([self._last_a, self._last_b], prepend=-1).T.ravel()
        is_b = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        boundaries = lengths_to_offsets(run_lengths)
        ids = np.empty(len(is_b), np.int32)
        separators = np.zeros(len(is_b), np.int32)
        ids[~is_b], ids[is_b] = self._a.ids, self._b.ids
        offsets = boundaries[2 * self._group_offsets]
        for separator, ends in enumerate(
            [boundaries[1::2], boundaries[2::2], offsets[offsets > 0]], start=1
        ):
            separators[ends - 1] = separator

        dict_encoded = pa.array(ids).dictionary_encode()
        id_strings = dict_encoded.dictionary.cast(pa.string())
        suffixed_ids = pa.concat_arrays(
            pc.binary_join_element_wise(id_strings, s, "") for s in _SEPARATORS
        )
        serialized = Texts.of(
            suffixed_ids.take(
                separators * len(id_strings) + dict_encoded.indices.to_numpy()
            )
        )
        return (
            Texts(serialized.data, serialized.offsets[offsets])
            .to_arrow()
            .cast(pa.string())
        )

    def id_pairs(self) -> pa.Array:
        ids = self._a.ids[self._link_a], self._b.ids[self._link_b]
        shape = len(self._link_offsets), *(
            int(column.max(initial=0)) + 1 for column in ids
        )
        keys = np.sort(
            np.ravel_multi_index(
                (offsets_to_segment_ids(self._link_offsets), *ids), shape
            )
        )
        runs = run_offsets(keys)
        doc_indices, id_a, id_b = np.unravel_index(keys[runs[:-1]], shape)
        offsets = np.searchsorted(doc_indices, np.arange(shape[0]))
        return _build_struct_lists(offsets, id_a=id_a, id_b=id_b, links=np.diff(runs))


def align_tokens(
    docs: DataFrame,
    a: SharedTokenizer,
    b: SharedTokenizer,
    columns: Sequence[str] = tuple(COLUMNS),
) -> DataFrame:
    """Prefix each text with a space, encode it with both tokenizers, and add these ``columns``:

    - ``ids_a`` and ``ids_b``: the token ids, with lengths ``n_a`` and ``n_b``.
    - ``links``: the positions of all ``n_links`` pairs of tokens whose bytes overlap, in order.
    - ``groups``: the ``n_groups`` shortest runs of tokens that cover the same bytes on both sides,
      as ids in the form ``a1,a2|b1;a3|b2,b3``.
    - ``id_pairs``: each distinct pair of linked ids, with its link count.

    Tokenizers must be byte-level BPE or SentencePiece models. A text yields no tokens if it is null
    or empty, or if either tokenizer fails to round-trip it exactly. Rows are processed independently
    without a shuffle, so duplicates are preserved and empty input produces empty output.
    """

    def align_batch(texts: Texts) -> dict:
        alignment = _Alignment(*_tokenize(texts, [a.encoder(), b.encoder()]))
        return {name: getattr(alignment, name)() for name in columns}

    return annotate(
        docs,
        ", ".join(f"{name} {COLUMNS[name]}" for name in columns),
        lambda: align_batch,
    )
