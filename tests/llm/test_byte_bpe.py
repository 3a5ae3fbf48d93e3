import hashlib
from collections import Counter
from itertools import batched, chain

import pyarrow as pa
import pytest
import tiktoken

from loadbay.llm import queries
from loadbay.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_documents,
    encode_documents,
    read_ranks,
)
from loadbay.llm.split_classes import splitter_for
from loadbay.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import edge_case_rows, row_multiset, sample_rows, very_long_text

RANKS = read_ranks(resolve_tokenizer_path(queries.BYTE_RANKS))
ENCODE = tiktoken.Encoding(
    "own", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
).encode_ordinary


def test_edge_case_rows_match_tiktoken_and_round_trip(awkward_docs):
    encoded_df = encode_documents(awkward_docs, RANKS, block_bytes=1500)
    decoded_df = decode_documents(encoded_df, RANKS)
    actual = Counter(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in decoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(ENCODE(text or "")), (text or "").encode())
        for doc_id, text in edge_case_rows()
    )


def test_pretokenization_matches_tiktoken_for_every_code_point():
    encode_word = tiktoken.Encoding(
        "word", pat_str="(?s).+", mergeable_ranks=RANKS, special_tokens={}
    ).encode_ordinary
    code_points = chain(range(0xD800), range(0xE000, 0x110000))
    # The contraction is a separate pre-token only after a letter, a number or whitespace.
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in batch)
        for batch in batched(code_points, 512)
    ]
    for text, words in zip(texts, splitter_for(SPLIT_PATTERN).split(pa.array(texts))):
        assert list(chain.from_iterable(map(encode_word, words))) == ENCODE(text)


def test_encodes_very_long_text_and_newly_assigned_unicode_letter(documents):
    rows = [(1, very_long_text()), (2, "a\u088f's")]
    encoded_table = encode_documents(documents(rows), RANKS).toArrow().sort_by("doc_id")
    assert encoded_table["ids"].to_pylist() == [ENCODE(text) for _, text in rows]


def test_encodes_empty_table_and_null_text(documents):
    assert encode_documents(documents([]), RANKS).count() == 0
    assert [
        tuple(row) for row in encode_documents(documents([(1, None)]), RANKS).collect()
    ] == [(1, [])]


def test_decode_handles_null_ids_and_rejects_unknown_ids(spark):
    assert (
        decode_documents(spark.sql("SELECT CAST(NULL AS array<int>) AS ids"), RANKS)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_documents(
            spark.sql("SELECT array(1) AS ids"), {b"a": 0, b"c": 2}
        ).collect()


def test_round_trip_query_matches_tiktoken(spark, sample_dir):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter(
        (
            doc_id,
            len(ENCODE(text)),
            sha256(",".join(map(str, ENCODE(text)))),
            sha256(text),
        )
        for doc_id, text in sample_rows(sample_dir)
    )
    result_df = queries.byte_bpe_round_trip(spark, sample_dir)
    assert (
        row_multiset(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
