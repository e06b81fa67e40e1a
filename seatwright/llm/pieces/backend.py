"""A SentencePiece model rebuilt from the parts of the ``tokenizers`` library."""

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from seatwright.llm.pieces.model_file import (
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

# The metaspace marker, which represents a space inside pieces.
SPACE_MARKER = "▁"


def build_normalizer(model: PieceModel) -> normalizers.Normalizer | None:
    """Build the model's character and whitespace normalizer, or return None if it needs none."""
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.remove_extra_whitespace:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        )
    return normalizers.Sequence(steps) if steps else None


def _matchable_pieces(model: PieceModel) -> list[str]:
    """Return all pieces, prefixing a space to those that must never match input text.

    Normalized text contains no literal spaces, so the prefix prevents a match.
    """
    matchable = model.of_type(NORMAL, USER_DEFINED, BYTE)
    return [piece if piece in matchable else f" {piece}" for piece in model.pieces]


def _build_unigram_model(model: PieceModel) -> models.Unigram:
    min_score = min(
        model.scores[piece_id] for piece_id in model.of_type(NORMAL).values()
    )
    # A byte piece must score lower than any other segmentation of its six-character name.
    scores = [
        6 * (min(min_score, 0.0) - 10) - 1 if piece_type == BYTE else score
        for score, piece_type in zip(model.scores, model.types)
    ]
    vocabulary = list(zip(_matchable_pieces(model), scores))
    return models.Unigram(vocabulary, model.types.index(UNKNOWN), model.byte_fallback)


def _build_bpe_model(model: PieceModel) -> models.BPE:
    """Build a BPE model, inferring the merges because the model file doesn't store them.

    Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score.
    """
    normal_ids = model.of_type(NORMAL)
    pieces = _matchable_pieces(model)
    merges = [
        (piece[:split], piece[split:])
        for piece in sorted(
            normal_ids, key=lambda piece: -model.scores[normal_ids[piece]]
        )
        for split in range(len(piece) - 1, 0, -1)
        if piece[:split] in normal_ids and piece[split:] in normal_ids
    ]
    # On tied scores the leftmost pair merges first, so prefer the longer left piece.
    merges.sort(
        key=lambda pair: (-model.scores[normal_ids["".join(pair)]], -len(pair[0]))
    )
    return models.BPE(
        {piece: piece_id for piece_id, piece in enumerate(pieces)},
        merges,
        unk_token=pieces[model.types.index(UNKNOWN)],
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def build_segmenter(model: PieceModel) -> Tokenizer:
    """Build a tokenizer for text that is already normalized and has its dummy prefix."""
    build_model = (
        _build_unigram_model if model.model_type == UNIGRAM else _build_bpe_model
    )
    segmenter = Tokenizer(build_model(model))
    segmenter.normalizer = normalizers.Replace(" ", SPACE_MARKER)
    segmenter.add_tokens(
        [AddedToken(p, normalized=True) for p in model.of_type(USER_DEFINED)]
    )
    return segmenter


def build_decoder(model: PieceModel) -> Tokenizer:
    """Build a decoder that keeps the dummy prefix and skips control pieces."""
    surface_to_id = {
        (
            model.unknown_surface
            if piece_type == UNKNOWN
            else piece.replace(SPACE_MARKER, " ")
        ): piece_id
        for piece_id, (piece, piece_type) in enumerate(zip(model.pieces, model.types))
        if piece_type != CONTROL
    }
    decoder = Tokenizer(models.WordLevel(surface_to_id, model.unknown_surface))
    decoder.decoder = (
        decoders.ByteFallback() if model.byte_fallback else decoders.Fuse()
    )
    return decoder
