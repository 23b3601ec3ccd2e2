import os
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dayloom.llm import reports
from dayloom.llm.piece_search import UnigramSegmenter
from dayloom.llm.pieces import SPACE_MARKER, decode, encode
from tests.llm.corpus import documents, sort_rows, random_text, table
from tests.support import collect_sorted_rows, sample_dir, sample_rows

# Synthetic unigram vocabulary.
SCORES = {
    "a": -2.1,
    "b": -2.3,
    "ab": -3.7,
    "ba": -2.9,
    "aab": -4.3,
    "bab": -6.5,
    "abba": -5.9,
}


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer files")
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], reports.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model(library):
    return reports.default_piece_model()


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=8), unique=True))
def test_segmenter_finds_highest_scoring_segmentation(words):
    for word, pieces in zip(
        sorted(words), UnigramSegmenter(SCORES).cut_sorted(sorted(words))
    ):
        splits = (
            split
            for n in range(len(word))
            for split in combinations(range(1, len(word)), n)
        )
        best_score = max(
            sum(SCORES.get(word[a:b], -999) for a, b in pairwise([0, *split, None]))
            for split in splits
        )
        assert "".join(pieces) == word
        assert sum(map(SCORES.get, pieces)) == pytest.approx(best_score)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(st.text() | st.text(f"  aaeinrst=-.\n{SPACE_MARKER}é😀"), min_size=1)
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None)
@given(ids=st.lists(st.lists(st.integers(3, 300) | st.integers(3, 31_999)), min_size=1))
def test_decode_matches_sentencepiece(model, library, ids):
    decoded = model.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(row) if row else "" for row in ids]


def test_sample_documents_are_encoded_losslessly(spark, library):
    ids = {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in sample_rows("sf0.01", "documents")
    }
    expected = [(doc_id, ids[doc_id], len(ids[doc_id]), True) for doc_id in sorted(ids)]
    assert (
        collect_sorted_rows(reports.token_ids(spark, sample_dir("sf0.01"))) == expected
    )


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [
        (None, "  <s> two\t😀 "),
        (1, None),
        (2, ""),
        (3, "ab" * 9000),
        *[(4, " " * 70)] * 2,
    ]
    rows += [(5, random_text(1, 100_000)), (6, f"a{SPACE_MARKER}b")]
    encoded = encode(documents(spark, rows), model)
    expected = [
        (doc_id, library.encode(text or ""), doc_id != 6) for doc_id, text in rows
    ]
    assert collect_sorted_rows(encoded, "doc_id", "ids", "lossless") == expected
    texts = [(doc_id, (text or "").replace(SPACE_MARKER, " ")) for doc_id, text in rows]
    assert collect_sorted_rows(decode(encoded, model)) == sort_rows(texts)


def test_decode_skips_control_tokens_and_maps_invalid_ids_to_unknown(
    spark, model, library
):
    rows = enumerate([None, [], [1, *library.encode("a b"), 2], [-1, None, 32_000]])
    encoded = table(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32()))
    assert collect_sorted_rows(decode(encoded, model)) == [
        *enumerate(["", "", "a b", library.decode([0] * 3)])
    ]


def test_empty_table_round_trips(spark, model):
    assert decode(encode(documents(spark, []), model), model).isEmpty()
