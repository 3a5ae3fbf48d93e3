import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import edge_case_rows

CONFLICTING_COLUMN_NAMES = "key label cell found data spans size bucket shard n_words kept digest ids node document".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that creates a DataFrame from (doc_id, text) pairs."""

    def create_documents_df(rows):
        doc_ids, texts = zip(*rows) if rows else ((), ())
        table = pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
        )
        return spark.createDataFrame(table)

    return create_documents_df


@pytest.fixture(scope="session")
def awkward_docs(documents):
    """Return the edge-case documents, plus all-null columns and columns whose names collide with the operators' own."""
    null_columns = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    return documents(edge_case_rows()).withColumns(
        {**null_columns, **{name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}}
    )
