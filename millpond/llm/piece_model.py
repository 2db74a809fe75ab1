"""A SentencePiece model as plain data: its vocabulary table, word boundaries and token surface forms."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"
# Sentinel rank for a pair that cannot be merged.
_NEVER = 2**31 - 1
# A unigram model scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_Kind = ModelProto.SentencePiece.Type
_UNIGRAM_PIECES = pa.schema(
    {"piece": pa.string(), "id": pa.int32(), "score": pa.float64()}
)
_BPE_PIECES = pa.schema(
    {"piece": pa.string(), "id": pa.int32(), "rank": pa.int32(), "joint": pa.int32()}
)


@dataclass(frozen=True, eq=False)
class EncoderSpec:
    """The model data needed by executor tasks.

    - ``model`` is the serialised model, and ``verbatim_model`` is a copy for text that is already normalised.
    - ``keeps_text`` is true if normalisation only prepends ``prefix``.
    - ``cuts[a, b]`` is true if no piece contains byte ``a`` followed by a character starting with byte ``b``.
    - ``surfaces`` maps each token id to its decoded bytes.
    """

    model: bytes
    verbatim_model: bytes
    keeps_text: bool
    prefix: bytes
    cuts: np.ndarray
    surfaces: pa.BinaryArray


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A unigram or BPE model with byte fallback.

    ``pieces`` has each ``piece`` and its ``id``. A unigram piece has its ``score``. A BPE piece has the ``rank`` of the
    merge that makes it, -1 for a single character, and as ``joint`` the length of its left half.
    """

    is_bpe: bool
    pieces: pa.Table
    longest_piece: int
    unknown_score: float
    first_byte_id: int
    spelling: EncoderSpec

    @classmethod
    def load(cls, model_file: str) -> Self:
        """Load a ``.model`` file. Raises ValueError if a lattice cannot reproduce the model's encoding exactly."""
        model = ModelProto.FromString(Path(model_file).read_bytes())
        piece_types = [piece.type for piece in model.pieces]
        spec = model.trainer_spec
        if (
            spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or not spec.byte_fallback
        ):
            raise ValueError(
                "only unigram and BPE models with byte fallback are supported"
            )
        if (
            _Kind.USER_DEFINED in piece_types
            or _Kind.UNUSED in piece_types
            or spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "user-defined pieces, unused pieces and spaces as suffixes are not supported"
            )

        vocab = {
            piece.piece.replace(SPACE_MARK, " "): (piece_id, piece.score)
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == _Kind.NORMAL
        }
        is_bpe = spec.model_type == TrainerSpec.BPE
        return cls(
            is_bpe,
            (
                _merge_table(vocab)
                if is_bpe
                else pa.table([list(vocab), *zip(*vocab.values())], _UNIGRAM_PIECES)
            ),
            max(map(len, vocab)),
            min(score for _, score in vocab.values()) - _UNKNOWN_PENALTY,
            piece_types.index(_Kind.BYTE),
            _build_encoder_spec(model, list(vocab)),
        )


def _merge_table(vocab: dict[str, tuple[int, float]]) -> pa.Table:
    """Build the BPE table by replaying each piece's merges. Omit unreachable pieces, which no encoding can contain."""
    rank_by_score = {
        score: rank
        for rank, score in enumerate(
            sorted({score for _, score in vocab.values()})[::-1]
        )
    }
    ranks = {piece: rank_by_score[score] for piece, (_, score) in vocab.items()}
    rows = []
    for piece, (piece_id, _) in vocab.items():
        symbols, merge_ranks, split_point = list(piece), [-1], 0
        while len(symbols) > 1:
            rank, i = min(
                (ranks.get(left + right, _NEVER), i)
                for i, (left, right) in enumerate(pairwise(symbols))
            )
            if rank == _NEVER:
                break
            merge_ranks = [*merge_ranks, rank]
            split_point = len(symbols[0])
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        else:
            if merge_ranks != sorted(merge_ranks):
                raise ValueError(
                    f"the piece {piece!r} needs a merge that outranks one of its own parts"
                )
            rows.append((piece, piece_id, merge_ranks[-1], split_point))
    return pa.table(list(zip(*rows)), _BPE_PIECES)


def _build_encoder_spec(model: ModelProto, pieces: list[str]) -> EncoderSpec:
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for prev_byte, next_byte in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        is_boundary[prev_byte, next_byte] = False

    def decode_piece(piece: ModelProto.SentencePiece) -> bytes:
        if piece.type == _Kind.BYTE:
            return bytes([int(piece.piece.strip("<>"), 16)])
        special_surfaces = {
            _Kind.UNKNOWN: model.trainer_spec.unk_surface,
            _Kind.CONTROL: "",
        }
        return special_surfaces.get(
            piece.type, piece.piece.replace(SPACE_MARK, " ")
        ).encode()

    verbatim_model = ModelProto()
    verbatim_model.CopyFrom(model)
    verbatim_model.normalizer_spec.Clear()
    verbatim_model.normalizer_spec.add_dummy_prefix = (
        verbatim_model.normalizer_spec.remove_extra_whitespaces
    ) = False
    return EncoderSpec(
        model.SerializeToString(),
        verbatim_model.SerializeToString(),
        not (
            model.normalizer_spec.precompiled_charsmap
            or model.normalizer_spec.remove_extra_whitespaces
        ),
        b" " if model.normalizer_spec.add_dummy_prefix else b"",
        is_boundary,
        pa.array([decode_piece(piece) for piece in model.pieces], pa.binary()),
    )
