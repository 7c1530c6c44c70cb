import random
import struct

import pytest
from pyspark.sql import functions as F

from starmart.llm.pieces import decode, encode
from starmart.llm.queries import sentencepiece_round_trip, token_counts
from starmart.llm.token_counts import count_tokens
from starmart.llm.vocabulary import SPACE, Vocabulary, load_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    read_sample_table,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def build_unigram_model(scores: dict[str, float], byte_fallback: bool = True) -> bytes:
    """Serialise a SentencePiece unigram model with the given piece scores, encoding each protobuf field manually."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    specs = encode_field(
        2, b"\x18\x01\x98\x02" + bytes([byte_fallback])
    ) + encode_field(3, b"\x18\x01\x20\x00")
    return b"".join(pieces) + specs


def assert_matches_sentencepiece(spark, vocabulary, texts):
    expected = [vocabulary.processor.encode(text or "") for text in texts]
    docs = make_docs_df(spark, texts)
    assert collect_by_doc_id(encode(docs, vocabulary), "ids") == expected
    assert collect_by_doc_id(count_tokens(docs, vocabulary), "n_tokens") == list(
        map(len, expected)
    )


def test_edge_case_and_long_texts_match_sentencepiece(spark, vocabulary):
    char_runs = [
        char * length + suffix
        for char in " -=a."
        for length in range(1, 50)
        for suffix in ("", "the")
    ]
    assert_matches_sentencepiece(
        spark,
        vocabulary,
        [
            *EDGE_CASE_TEXTS,
            *char_runs,
            "<s> </s> <0x41>",
            generate_text(1, 500_000),
            "ab" * 5000,
        ],
    )


def test_concatenated_vocabulary_pieces_match_sentencepiece(spark, vocabulary):
    pieces = [
        vocabulary.processor.id_to_piece(piece_id).replace(SPACE, " ")
        for piece_id in range(vocabulary.size)
    ] * 3
    random.Random(0).shuffle(pieces)
    assert_matches_sentencepiece(
        spark,
        vocabulary,
        ["".join(pieces[i : i + 50]) for i in range(0, len(pieces), 50)],
    )


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(0)
    pieces = sorted(
        {
            "a",
            "b",
            SPACE,
            *("".join(rng.choices(f"abc{SPACE}", k=2 + n % 4)) for n in range(90)),
        }
    )
    vocabulary = Vocabulary(
        build_unigram_model({piece: -rng.randrange(1, 2000) / 128 for piece in pieces})
    )
    texts = ["".join(rng.choices("aabbc é", k=n % 60)) for n in range(300)]
    assert_matches_sentencepiece(spark, vocabulary, texts)


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        Vocabulary(build_unigram_model({"a": -1.0}, byte_fallback=False))


def test_encode_decode_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two leading spaces",
        generate_text(1, 300),
        f"a{SPACE}b",
    ]
    encoded_df = encode(make_docs_df(spark, texts), vocabulary, verify=True)
    expected = [
        ((text or "").replace(SPACE, " "), SPACE not in (text or "")) for text in texts
    ]
    assert (
        collect_by_doc_id(
            decode(encoded_df.drop("text"), vocabulary), "text", "round_trip"
        )
        == expected
    )


def test_decode_handles_null_control_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.processor.piece_to_id(f"{SPACE}the")
    id_sequences = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, None, -1, 10**9],
        [int(vocabulary.byte_ids[0xC3])],
    ]
    ids_df = spark.createDataFrame(
        list(enumerate(id_sequences)), "doc_id long, ids array<int>"
    )
    assert collect_by_doc_id(decode(ids_df, vocabulary), "text") == [
        "",
        "",
        "the the",
        "the" + " ⁇ " * 3,
        "�",
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert collect_by_doc_id(encode(docs, vocabulary), "ids") == [
        vocabulary.processor.encode("a�b")
    ]


def test_token_queries_on_sample_data(spark, data_dir, vocabulary):
    sample_dir = data_dir / "sf0.01"
    expected = vocabulary.processor.encode(read_sample_table(sample_dir)["text"])
    assert collect_by_doc_id(
        sentencepiece_round_trip(spark, str(sample_dir)), "ids", "round_trip"
    ) == [(ids, True) for ids in expected]
    assert collect_by_doc_id(token_counts(spark, str(sample_dir)), "n_tokens") == list(
        map(len, expected)
    )
