import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.llm import queries, token_files
from loadbay.llm.tables import resolve_tokenizer_path
from loadbay.llm.token_files import (
    TokenFile,
    bits_per_token,
    pack_ids,
    read_manifest,
    read_token_files,
    unpack_ids,
    write_token_files,
)
from tests.llm.corpus import edge_case_rows, row_multiset, sample_rows, very_long_text

WORDS = resolve_tokenizer_path("word_bpe_49k.json")
BYTES = resolve_tokenizer_path("byte_bpe_50k.json")


def encode_rows(rows, path, end_id=1):
    tokenizer = Tokenizer.from_file(path)
    return [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]


def stored(spark, path):
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    return [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows]


@given(
    st.integers(1, 32).flatmap(
        lambda width: st.tuples(st.just(width), st.lists(st.integers(0, 2**width - 1)))
    )
)
def test_pack_ids_round_trips_at_exact_bit_width(case):
    width, ids = case
    packed = pack_ids(np.array(ids, np.uint32), width)
    assert int.from_bytes(packed, "little") == sum(
        value << index * width for index, value in enumerate(ids)
    )
    assert len(packed) == -(-len(ids) * width // 8)
    assert unpack_ids(packed, width, len(ids)).tolist() == ids


def test_bits_per_token_and_overflow_check():
    assert [bits_per_token(size) for size in (1, 2, 3, 49_408, 65_536, 65_537)] == [
        1,
        1,
        2,
        16,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8]), 3)


@pytest.mark.parametrize(
    "path, by_word, end_id", [(WORDS, True, 1), (BYTES, False, 70_000)]
)
def test_edge_case_rows_round_trip(
    spark, awkward_docs, tmp_path, monkeypatch, path, by_word, end_id
):
    for name, value in {
        "_BLOCK_TOKENS": 500,
        "_SLICE_BYTES": 2000,
        "_CACHED_WORDS": 300,
    }.items():
        monkeypatch.setattr(token_files, name, value)
    write_token_files(awkward_docs, str(tmp_path), path, end_id, by_word)
    actual = stored(spark, str(tmp_path))
    assert Counter(actual) == Counter(encode_rows(edge_case_rows(), path, end_id))
    doc_ids = [doc_id for doc_id, _ in actual]
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])

    all_tokens = [token for _, ids in actual for token in ids]
    for entry in read_manifest(spark, str(tmp_path)).collect():
        with pa.OSFile(str(tmp_path / entry.file)) as source:
            file = TokenFile(source)
            assert file.width == (17 if end_id > 65_535 else 16)
            start, end = entry.n_tokens // 7, entry.n_tokens - 1
            assert (
                file.tokens(start, end).tolist()
                == all_tokens[entry.start + start : entry.start + end]
            )
            assert file.document(0)[-1] == end_id


def test_very_long_text_round_trips(spark, documents, tmp_path):
    rows = [(1, very_long_text())]
    write_token_files(documents(rows), str(tmp_path / "store"), WORDS, 1, by_word=True)
    assert stored(spark, str(tmp_path / "store")) == encode_rows(rows, WORDS)
    assert [path.name for path in tmp_path.iterdir()] == ["store"]


def test_writes_empty_table_and_rejects_existing_output(spark, documents, tmp_path):
    write_token_files(documents([]), str(tmp_path), WORDS, 1)
    assert stored(spark, str(tmp_path)) == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents([(1, "a")]), str(tmp_path), WORDS, 1)


def test_packed_token_ids_query(spark, sample_dir):
    documents = sorted(encode_rows(sample_rows(sample_dir), WORDS))
    starts = accumulate((len(ids) for _, ids in documents), initial=0)
    expected = Counter(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for (doc_id, ids), start in zip(documents, starts)
    )
    assert (
        row_multiset(
            queries.packed_token_ids(spark, sample_dir),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )
