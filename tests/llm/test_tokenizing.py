"""Test token ids against SentencePiece and unigram counts against a reference Viterbi search."""

import hashlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketspace.llm import jobs
from basketspace.llm.corpus import resolve_tokenizer_path
from basketspace.llm.piece_encoding import (
    Decoder,
    Encoder,
    LibraryMismatchError,
    decode_documents,
    encode_documents,
)
from basketspace.llm.piece_vocabulary import PieceVocabulary
from basketspace.llm.token_counts import (
    TRIE_DEPTH,
    UNKNOWN_PENALTY,
    UnigramModel,
    count_tokens,
    log_probabilities,
)
from tests.llm.corpora import to_row_multiset, create_documents_df, make_edge_case_rows

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)
text_fragments = st.sampled_from(
    [" ", "   ", "the", "in", "e", "\r\n", "▁", "=", "ab" * 40]
)
texts = st.lists(
    st.lists(text_fragments | st.text(max_size=3)).map("".join), min_size=1, max_size=4
)


def model_file() -> str:
    return resolve_tokenizer_path(jobs.PIECE_MODEL)


@cache
def coders() -> tuple[PieceVocabulary, Encoder, Decoder]:
    vocabulary = PieceVocabulary(model_file())
    return (
        vocabulary,
        Encoder(vocabulary, check=False),
        Decoder(vocabulary, check=False),
    )


def find_best_segmentation(text: str, scores: dict[str, float]) -> tuple[float, int]:
    """Return the Viterbi score and token count for the full text, with no trie or pre-tokenization."""
    best = [(0.0, 0)]
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    for end in range(1, len(text) + 1):
        starts = (
            start for start in range(max(end - 16, 0), end) if text[start:end] in scores
        )
        candidates = [
            (best[s][0] + scores[text[s:end]], best[s][1] + 1) for s in starts
        ]
        if text[end - 1] not in scores:
            candidates.append(
                (best[-1][0] + unknown_score, best[-1][1] + len(text[end - 1].encode()))
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


@deterministic_settings
@given(texts=texts)
def test_encode_and_decode_match_sentencepiece(texts):
    vocabulary, encoder, decoder = coders()
    pre_tokens = vocabulary.pre_tokens(pa.array(texts))
    ids = pre_tokens.concatenate(encoder.encode(pre_tokens.flat))
    expected = vocabulary.library.encode(texts)
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == [
        vocabulary.library.decode(i) or "" for i in expected
    ]


def test_edge_case_rows_round_trip(spark):
    processor = coders()[0].library
    rows = make_edge_case_rows()
    actual = encode_documents(create_documents_df(spark, rows), model_file()).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(actual, rows):
        assert row.ids == processor.encode(text or "")
        assert row.decoded == (text or "").replace("▁", " ")


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # Synthetic test bytes: 0xFF is never valid in UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, cast(x'61ff62' AS string) AS text")
    assert encode_documents(invalid_df, model_file()).first().decoded == "a�b"


def test_decode_handles_null_special_and_invalid_ids(spark):
    the_id, byte_offset = 272, 3
    cases = [
        (None, ""),
        ([1, the_id, None, the_id, 2], "the the"),
        ([byte_offset + 0xE2, byte_offset + 0x82, the_id], "�� the"),
        ([byte_offset + 0xC3, 1, byte_offset + 0xA9], "��"),
        ([99_999, the_id, -1], " ⁇  the ⁇ "),
    ]
    encoded_df = spark.createDataFrame(
        [(0, ids) for ids, _ in cases], "doc_id long, ids array<int>"
    )
    actual = decode_documents(encoded_df, model_file()).collect()
    assert [row.text for row in actual] == [text for _, text in cases]


def test_encoder_raises_on_sentencepiece_mismatch():
    vocabulary = PieceVocabulary(model_file())
    del vocabulary.ids["▁the"]
    with pytest.raises(LibraryMismatchError):
        Encoder(vocabulary, check=True).encode(pa.array(["▁a", "▁the"]))


def test_round_trip_job_digests_match_sentencepiece(spark, data_dirs):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    processor = coders()[0].library
    expected = Counter()
    for row in jobs.read(spark, data_dirs["small"]).collect():
        ids = processor.encode(row.text)
        digests = compute_digest(",".join(map(str, ids))), compute_digest(
            processor.decode(ids)
        )
        expected[row.doc_id, len(ids), *digests] += 1
    assert to_row_multiset(jobs.piece_round_trip(spark, data_dirs["small"])) == expected


@deterministic_settings
@given(
    scores=st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    words=st.lists(st.text("abé🙂", max_size=12), max_size=12),
)
def test_trie_finds_best_segmentation_with_ties_and_unknown_characters(scores, words):
    words = [
        *words,
        *(word * (TRIE_DEPTH // len(word) + 1) for word in words[:1] if word),
    ]
    actual = UnigramModel(scores).terminals(pa.array(words, pa.string())).to_pylist()
    assert [(row["score"], row["tokens"]) for row in actual] == [
        find_best_segmentation(w, scores) for w in words
    ]


def test_token_counts_match_full_text_viterbi(spark, data_dirs):
    vocabulary = coders()[0]
    documents_df = jobs.read(spark, data_dirs["small"]).select("doc_id", "text")
    scores = log_probabilities(vocabulary)
    assert scores["▁the"] > scores["▁theory"] and max(scores.values()) < 0
    edge_case_counts_df = count_tokens(
        create_documents_df(spark, make_edge_case_rows()), model_file()
    )
    actual = [
        *edge_case_counts_df.collect(),
        *jobs.token_counts(spark, data_dirs["small"]).collect(),
    ]
    for row, (doc_id, text) in zip(
        actual, [*make_edge_case_rows(), *documents_df.collect()], strict=True
    ):
        score, n_tokens = find_best_segmentation(
            vocabulary.library.normalize(text or ""), scores
        )
        assert (row.doc_id, row.n_tokens) == (doc_id, n_tokens)
        assert row.log_probability == pytest.approx(score)


@pytest.mark.parametrize("operator", [encode_documents, count_tokens])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, []), model_file()).collect() == []
