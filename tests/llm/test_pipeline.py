from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from loadbay.llm.byte_bpe import read_ranks
from loadbay.llm.queries import BYTE_RANKS
from loadbay.llm.scratch import store
from loadbay.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import generate_prose, replace_random_words


def write_benchmark(data_dir, text):
    pq.write_table(
        pa.table({"item_id": [1], "text": [text]}), data_dir / "benchmark.parquet"
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = f"<{generate_prose('passage', 60)}>."
    benchmark_text = generate_prose("item", 20)
    texts = {
        1: generate_prose(1, 200),
        2: generate_prose(1, 200),
        3: replace_random_words(generate_prose(1, 200), 2),
        4: "Home | News | Sport\n" + generate_prose(4, 80),
        5: "spam spam spam. " * 40,
        6: f"{generate_prose(6, 60)}A{passage}B{generate_prose(60, 60)}",
        7: f"{generate_prose(7, 60)}C{passage}D{generate_prose(70, 60)}",
        8: f"{generate_prose(8, 60)} {benchmark_text.upper()}",
        9: None,
    }
    table = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "lang": ["en"] * 9,
        "n_chars": [0] * 9,
    }
    pq.write_table(pa.table(table), tmp_path / "documents.parquet")
    write_benchmark(tmp_path, benchmark_text)

    tokens_by_rank = {
        rank: token
        for token, rank in read_ranks(resolve_tokenizer_path(BYTE_RANKS)).items()
    }
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {
        row.doc_id: b"".join(map(tokens_by_rank.get, row.ids)).decode() for row in rows
    } == {
        1: texts[1],
        4: generate_prose(4, 80),
        6: texts[6].replace(passage, ""),
        7: texts[7].replace(passage, ""),
    }


def test_every_stage_handles_edge_case_rows(spark, awkward_docs, tmp_path):
    write_benchmark(tmp_path, generate_prose(6, 90)[:100])
    docs = awkward_docs
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == awkward_docs.dtypes
        docs = store(stage(spark, docs, str(tmp_path)))
    assert Counter(row.doc_id for row in docs.collect()) == Counter(
        [1, 5, 6, None, 7, 8, 9]
    )


def test_output_is_empty_when_first_stage_drops_all_rows(spark, documents, tmp_path):
    documents([(1, "short")]).write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(tmp_path, generate_prose("item", 20))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
