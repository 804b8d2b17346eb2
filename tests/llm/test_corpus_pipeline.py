import corpus_pipeline
from shelfmill.llm.bpe import BytePairTokenizer
from shelfmill.llm.queries import TOKENIZER_FILE, read_table
from shelfmill.operators.frames import create_literal_df
from tests.llm.samples import make_documents_df, prose


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean = {doc_id: prose(80, doc_id) for doc_id in range(60)} | {
        None: prose(80, "no id")
    }
    clean[60] = prose(100_000, "long")
    item = prose(20, "item")
    # The low-quality documents and the password are synthetic test data.
    low_quality = {
        doc_id: prose(80, doc_id).upper().replace(" ", "$$ ")
        for doc_id in range(100, 140)
    }
    dirty_rows = [
        (200, clean[1]),
        (201, f"{clean[2]} tail"),
        (202, f"{prose(60, 202)} {item}"),
        (203, f"{prose(80, 203)} password=madeup99 end"),
        (204, None),
        (205, ""),
        (3, clean[3]),
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    tables = {
        "documents": make_documents_df(
            spark, [*clean.items(), *low_quality.items(), *dirty_rows]
        ),
        "labels": create_literal_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_literal_df(spark, [(1, item)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    decoded = BytePairTokenizer.load(TOKENIZER_FILE).decode("token_ids")
    results = (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", decoded).collect()
    )
    assert len(results) == len(clean) + 1
    assert dict(results) == clean | {203: f"{prose(80, 203)} [SECRET] end"}


def test_empty_table_preserves_schema(spark, tiny_dir):
    empty_df = read_table(spark, tiny_dir, "documents").filter("false")
    *filtered_dfs, final_df = (
        stage(spark, empty_df, tiny_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == empty_df.dtypes and df.isEmpty() for df in filtered_dfs)
    assert final_df.isEmpty()
