import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from clicktide.llm import piece_transducer, queries
from clicktide.llm.piece_normaliser import SPACE_MARK
from clicktide.llm.piece_transducer import PieceTransducer
from clicktide.llm.tokenization import DEFAULT_MODEL, Tokenizer
from tests.llm import samples
from tests.llm.samples import index_by_id, generate_text

MODEL = (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def generate_edge_case_texts(count, extras=()):
    """Generate random texts from pieces, character runs, markers and out-of-vocabulary symbols."""
    rng = random.Random(0)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(n).replace(SPACE_MARK, " ")
        for n in range(len(REFERENCE_TOKENIZER))
    ]
    edge_cases = [
        " ",
        " " * 19,
        SPACE_MARK,
        "\n",
        "\t",
        "\x00",
        "aaaaa",
        "=====",
        "𝔘",
        "�",
        "<s>",
    ]
    fragment_pools = [pieces, edge_cases, extras] if extras else [pieces, edge_cases]
    return [
        "".join(rng.choice(rng.choice(fragment_pools)) for _ in range(rng.randrange(9)))
        for _ in range(count)
    ]


def test_shortest_path_encoding_matches_sentencepiece(tokenizer):
    texts = [*generate_edge_case_texts(20_000), "a" * 700, " " * 700]
    assert tokenizer.transducer.encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_encodes_runs_without_split_points_in_chunks(tokenizer, monkeypatch):
    monkeypatch.setattr(piece_transducer, "_LATTICE_BYTES", 1_001)
    texts = ["a" * 200_001, "x", " " * 5_000, "то" * 3_000, "theanthere" * 500]
    assert tokenizer.transducer.encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_decoding_matches_sentencepiece(tokenizer):
    encoded = REFERENCE_TOKENIZER.encode(generate_edge_case_texts(3_000))
    id_lists = [
        *encoded,
        *([1, *ids, 2] for ids in encoded),
        [0, 300],
        [3 + 0xC3],
        [3 + 0x20],
    ]
    decoded = tokenizer.transducer.decode(pa.array(id_lists)).to_pylist()
    assert decoded == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]
    with pytest.raises(ValueError, match="outside"):
        tokenizer.transducer.decode(pa.array([[len(REFERENCE_TOKENIZER)]]))


def test_unigram_with_collapsed_whitespace_matches_sentencepiece():
    model = ModelProto.FromString(MODEL)
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece in model.pieces:
        # Multiples of 1/64 sum exactly, even in SentencePiece's single-precision arithmetic.
        piece.score = -rng.randrange(64, 1_000) / 64
    serialized_model = model.SerializeToString()
    texts = generate_edge_case_texts(3_000)
    expected = SentencePieceProcessor(model_proto=serialized_model).encode(texts)
    assert (
        PieceTransducer(serialized_model).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_decoding_replaces_each_invalid_utf8_byte(tokenizer):
    invalid_utf8 = [
        b"\xe2\x82",
        b"a\xf0\x9f\x98b",
        b"\xed\xa0\x80",
        b"\xc3\xa9\xa9\xff",
    ]
    id_lists = [
        [REFERENCE_TOKENIZER.piece_to_id(f"<0x{byte:02X}>") for byte in text]
        for text in invalid_utf8
    ]
    assert tokenizer.transducer.decode(
        pa.array(id_lists)
    ).to_pylist() == REFERENCE_TOKENIZER.decode(id_lists)


# Characters that normalization folds, composes with adjacent characters, maps to spaces or drops.
NORMALIZATION_CHARS = [
    *"ﬁＡ①™ｶﾞe¨ﷺ가\u0301\u0323\u1100\u1161\u11a8\u00a0\u200b\u3000\x01\x7f"
]
# These pieces overlap each other and themselves, and contain characters subject to normalization.
USER_PIECES = [
    "<turn>",
    "<turn>Ａ",
    "n><t",
    "aaaaaaa",
    "\n\n",
    "ﬁ!",
    f"{SPACE_MARK}<b>",
]


def as_unigram(model):
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randrange(64, 1_000) / 64


def squeezing(model):
    model.normalizer_spec.remove_extra_whitespaces = True


def without_prefix(model):
    model.normalizer_spec.add_dummy_prefix = False


def folding(model):
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
    character_map = ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.precompiled_charsmap = character_map


def with_user_pieces(model):
    for piece in USER_PIECES:
        model.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)


def without_bytes(model):
    model.trainer_spec.byte_fallback = False
    del model.pieces[
        REFERENCE_TOKENIZER.piece_to_id("<0x00>") : REFERENCE_TOKENIZER.piece_to_id(
            "<0xFF>"
        )
        + 1
    ]


@pytest.mark.parametrize(
    "changes",
    [
        [folding],
        [folding, squeezing],
        [folding, squeezing, without_prefix],
        [with_user_pieces],
        [with_user_pieces, folding, without_prefix],
        [without_bytes],
        [as_unigram, folding, squeezing, without_bytes],
    ],
    ids=lambda changes: "-".join(change.__name__ for change in changes),
)
def test_model_variants_match_sentencepiece(changes):
    model = ModelProto.FromString(MODEL)
    for change in changes:
        change(model)
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    transducer = PieceTransducer(model.SerializeToString())
    texts = [
        *generate_edge_case_texts(4_000, NORMALIZATION_CHARS + USER_PIECES * 2),
        "a" * 2_000,
        "𝔘😀" * 400,
    ]
    expected = reference.encode(texts)
    assert transducer.encode(pa.array([*texts, None])).to_pylist() == [*expected, None]
    assert transducer.decode(pa.array(expected)).to_pylist() == reference.decode(
        expected
    )
    assert transducer.encode(pa.array([""])).to_pylist() == [[]]


def test_unigram_model_prefers_user_defined_pieces():
    model = ModelProto.FromString(MODEL)
    as_unigram(model)
    with_user_pieces(model)
    # User-defined piece scores are inexact in binary, so rounding would break ties in runs of a
    # single letter.
    texts = [
        f"{generate_text(n, 2)}{a}{b}x"
        for n, a in enumerate(USER_PIECES)
        for b in USER_PIECES
    ]
    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts
    )
    actual = PieceTransducer(model.SerializeToString()).encode(pa.array(texts))
    assert actual.to_pylist() == expected


def test_rejects_model_with_whitespace_as_suffix():
    model = ModelProto.FromString(MODEL)
    model.trainer_spec.treat_whitespace_as_suffix = True
    with pytest.raises(ValueError, match="spaces after words"):
        PieceTransducer(model.SerializeToString())


def test_query_matches_sentencepiece_and_round_trips(spark, small_tables):
    rows_by_id = index_by_id(queries.sentencepiece_round_trip(spark, small_tables))
    for doc in samples.read_table_rows(small_tables, "documents"):
        ids = REFERENCE_TOKENIZER.encode(doc["text"])
        assert rows_by_id[doc["doc_id"]][1:] == (len(ids), ids, True)


def test_handles_edge_cases(spark, tokenizer):
    texts = [*samples.EDGE_CASE_TEXTS * 2, generate_text(1, 100_000), SPACE_MARK]
    docs = samples.with_clashing_columns(
        samples.corpus(spark, texts), "token_ids", "ids"
    )
    decoded_col = tokenizer.decode(tokenizer.encode("text"))
    rows_by_id = index_by_id(tokenizer.tokenize(docs).withColumn("back", decoded_col))
    for doc_id, text in enumerate(texts[:-1]):
        row = rows_by_id[doc_id]
        assert row.token_ids == (
            None if text is None else REFERENCE_TOKENIZER.encode(text)
        )
        assert (row.back, row.round_trip, row.ids) == (
            text,
            text is not None or None,
            "extra",
        )
    assert rows_by_id[len(texts) - 1].round_trip is False
    assert tokenizer.tokenize(samples.corpus(spark, [])).collect() == []


def test_encodes_text_once_for_all_three_columns(
    spark, small_tables, tokenizer, capsys
):
    tokenizer.tokenize(queries.DOCUMENTS.read(spark, small_tables)).explain()
    assert capsys.readouterr().out.count("over_slices(") == 1
