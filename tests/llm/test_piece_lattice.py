import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from millpond.llm import piece_lattice
from millpond.llm.corpus import PIECE_MODEL, tokenizer_file
from millpond.llm.piece_model import PieceModel
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_duplicate_and_null_ids,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_file(PIECE_MODEL))


def write_unigram_model(path, byte_fallback: bool = True) -> str:
    """Write a unigram model with synthetic pieces and scores, and return its path."""
    rng = random.Random(2)
    piece_types = ModelProto.SentencePiece.Type
    proto = ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        byte_fallback,
    )
    proto.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for byte in range(256 * byte_fallback):
        proto.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    for length in range(1, 5):
        for letters in product("▁abc", repeat=length):
            if length == 1 or rng.random() < 0.4:
                proto.pieces.add(piece="".join(letters), score=-rng.randint(8, 40) / 4)
    path.write_bytes(proto.SerializeToString())
    return str(path)


def assert_encodes_like_sentencepiece(spark, staging, model, rows, **options):
    processor = SentencePieceProcessor(model_proto=model.spelling.model)
    encoded = piece_lattice.encode(table(spark, rows), model, staging, **options)
    result = encoded.select(
        "doc_id", "ids", piece_lattice.decode("ids", model), "block"
    ).collect()
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert Counter(
        (doc_id, tuple(ids), text, passthrough)
        for doc_id, ids, text, passthrough in result
    ) == Counter(
        (doc_id, tuple(ids), processor.decode(ids) if ids else "", "other")
        for doc_id, ids in expected
    )


def test_bpe_ids_and_decoded_texts_match_sentencepiece(spark, staging, model):
    rng = random.Random(1)
    pieces = model.pieces["piece"].to_pylist()
    concatenated = ["".join(rng.choices(pieces, k=300)) for _ in range(40)]
    compound_words = [
        " ".join(
            "".join(rng.choices(pieces[:3000], k=4)).replace(" ", "")
            for _ in range(3000)
        )
    ]
    patterns = (" ", "a", "=", "-", "ab", "\r", "*/", ". ")
    runs = [
        "\n".join(pattern * length for length in range(1, 70)) for pattern in patterns
    ]
    long_texts = ["\n".join(pieces), "z" * 50_000, generate_text(1, 9000)]
    rows = with_duplicate_and_null_ids(
        [*EDGE_CASE_TEXTS, "a▁mark", *runs, *concatenated, *compound_words, *long_texts]
    )
    assert_encodes_like_sentencepiece(spark, staging, model, rows, block_bytes=30_000)


def test_best_paths_match_sentencepiece_ids(spark, model):
    processor = SentencePieceProcessor(model_proto=model.spelling.verbatim_model)
    words = [" internationalisation", "aaaaaaa", " " * 33 + "x", "𐍈", "\n"]
    df = spark.createDataFrame(
        pa.table({"word": words, "share": [0] * len(words), "uses": words})
    )
    assert dict(piece_lattice.best_paths(df, model).collect()) == {
        word: processor.encode(word) for word in words
    }


def test_unigram_ids_match_sentencepiece(spark, staging, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aaabbbccc  é", k=rng.randint(1, 120))) for _ in range(200)
    ]
    unigram = PieceModel.load(write_unigram_model(tmp_path / "made-up.model"))
    assert_encodes_like_sentencepiece(
        spark, staging, unigram, with_duplicate_and_null_ids([None, "", " ", *texts])
    )


def test_decode_handles_edge_case_ids(spark, model):
    ids = [None, [], [1, 272, 2], [None, -5, 99_999, 272], [3 + 0xFF]]
    df = spark.createDataFrame(pa.table({"ids": pa.array(ids, pa.list_(pa.int32()))}))
    decoded = [
        text for (text,) in df.select(piece_lattice.decode("ids", model)).collect()
    ]
    assert decoded == [None, "", "the", "the", "�"]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_encodes_tables_without_text(spark, staging, model, rows):
    assert_encodes_like_sentencepiece(spark, staging, model, rows)


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.load(
            write_unigram_model(tmp_path / "made-up.model", byte_fallback=False)
        )
