"""Test every query on empty and all-null tables with extra columns whose names may collide."""

import pytest
from pyspark.sql.functions import lit

from shelfmill.llm import queries
from shelfmill.operators.frames import create_literal_df
from tests.llm.samples import with_clashing_columns

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string",
}
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Each query's output columns (excluding the ID) and their expected values for an all-null row.
EXPECTED_RESULTS = {
    queries.near_duplicates: {"n_shingles": 0, "component_id": None, "kept": True},
    queries.benchmark_contamination: {
        **dict.fromkeys(["n_words", "n_hit", "n_items"], 0),
        "items_sha256": EMPTY_SHA256,
        "contaminated": False,
    },
    queries.bpe_round_trip: {
        "n_tokens": 0,
        "ids_sha256": EMPTY_SHA256,
        "decoded_sha256": EMPTY_SHA256,
    },
    queries.secret_spans: {
        **dict.fromkeys(["n_assign", "n_access", "n_hex"], 0),
        "base_sha256": EMPTY_SHA256,
        "spans": "",
    },
    queries.quality_scores: {"held_out": None, "score": 0, "predicted": 0},
    queries.language_predictions: {
        "held_out": None,
        "lang_pred": "und",
        "score": 0,
        "ambiguous": True,
    },
    queries.repeated_bytes: {
        "n_bytes": 0,
        "n_removed": 0,
        "n_spans": 0,
        "kept_sha256": EMPTY_SHA256,
    },
    queries.url_verdicts: {"host": "", "path": "", "rule": None, "verdict": "allow"},
    queries.license_labels: {
        **dict.fromkeys(["n_words", "n_base"], 0),
        **dict.fromkeys(["first_word", "last_word"]),
        **dict.fromkeys(["base_labels", "labels"], ""),
        "score": 0,
    },
}


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "nulls"])
def tables(spark, tmp_path_factory, request) -> tuple[str, int]:
    folder = tmp_path_factory.mktemp("tables")
    result_columns = {
        name: lit("extra") for columns in EXPECTED_RESULTS.values() for name in columns
    }
    for name, schema in TABLES.items():
        df = create_literal_df(
            spark, [[None] * len(schema.split(","))] * request.param, schema
        )
        with_clashing_columns(df).withColumns(result_columns).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder), request.param


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_returns_default_values_for_each_null_row(spark, tables, query):
    folder, row_count = tables
    result_df = query(spark, folder)
    assert result_df.columns[1:] == list(EXPECTED_RESULTS[query])
    assert (
        result_df.collect() == [(None, *EXPECTED_RESULTS[query].values())] * row_count
    )


def test_ignores_null_vectors(spark, tables):
    assert queries.nearest_vectors(spark, tables[0]).collect() == []
