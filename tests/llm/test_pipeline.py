import pytest

import corpus_pipeline
from tests.llm.corpora import (
    TextGenerator,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.support import create_df
from wardlens.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(
    spark, output_dir, texts: list[tuple], benchmark_items: list[str]
) -> str:
    rows = [
        (doc_id, text, "xx" if doc_id != 3 else None, None, text and len(text) or 0)
        for doc_id, text in texts
    ]
    with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_df(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    text_gen = TextGenerator(1, "ka lo mi ren tu sha vo pa de ix qu zor bel fy gn wh")
    clean_texts = [f"{text_gen.text(60)}\n{text_gen.text(60)}" for _ in range(8)]
    footer = text_gen.text(25)
    benchmark_item = text_gen.text(30)
    texts = [
        *enumerate(clean_texts[:6]),
        (None, clean_texts[6]),
        (7, clean_texts[7]),
        (7, clean_texts[7]),
        *((10, None), (11, ""), (12, "404 --- 500")),
        *(
            (20, f"{text_gen.text(50)}\n{footer}"),
            (21, f"{text_gen.text(50)}\n{footer}!"),
        ),
        (30, clean_texts[0].upper()),
        (40, f"{text_gen.text(30_000)} {benchmark_item}"),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), texts, [benchmark_item]
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, corpus_dir), name)
    return results


def test_each_stage_drops_only_expected_documents(outputs):
    ids_by_stage = {
        name: sorted(str(row.doc_id) for row in df.select("doc_id").collect())
        for name, df in outputs.items()
    }
    clean_ids = ["0", "1", "2", "3", "4", "5", "7", "20", "21", "None"]
    assert (
        ids_by_stage["language_id"]
        == ids_by_stage["line_dedup"]
        == sorted([*clean_ids, "7", "30", "40"])
    )
    assert ids_by_stage["simhash_near_dedup"] == sorted([*clean_ids, "40"])
    assert (
        ids_by_stage["benchmark_decontamination"]
        == ids_by_stage["best_fit_packing"]
        == sorted(clean_ids)
    )


def test_removes_duplicate_line_and_updates_n_chars(outputs):
    rows_by_id = {
        row.doc_id: row for row in outputs["benchmark_decontamination"].collect()
    }
    assert (rows_by_id[20].text.count("\n"), rows_by_id[21].text.count("\n")) == (1, 0)
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())


def test_stages_before_packing_preserve_input_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
        assert_columns_preserved(outputs[name])


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
