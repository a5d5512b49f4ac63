"""Test the pipeline stages on known cases, and every query on empty tables. All texts are synthetic."""

import inspect

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matinee.llm import queries
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in {
        "documents": "doc_id long, text string, n_chars long",
        "labels": "doc_id long, quality int, toxic int",
        "embeddings": "vec_id long, embedding array<float>",
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_each_stage_handles_its_cases_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 120) + "Write to us now."
        for doc_id in range(100, 300)
    }
    toxic_texts = {
        doc_id: f"{generate_text(doc_id, 60)} blorg fnarp zorch {generate_text(doc_id + 1000, 60)}"
        for doc_id in range(300, 340)
    }
    dirty_texts = {
        400: clean_texts[100].replace(" ", "  "),
        401: f"<{clean_texts[101][:400]}>",
        402: "Write to pat@example.org now",
    }
    labels = [
        (doc_id, int(doc_id in toxic_texts))
        for doc_id in [*clean_texts, *toxic_texts][::2]
    ] + [(None, 1), (1, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = corpus(
        spark,
        [*(clean_texts | toxic_texts | dirty_texts).items(), *make_edge_case_rows()],
    ).withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    stage_outputs, expected_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs[name] = dict(docs.select("doc_id", "text").collect())
        assert (
            docs.dtypes == expected_dtypes
            and docs.filter("NOT n_chars <=> length(text)").isEmpty()
        )
        assert clean_texts.items() <= stage_outputs[name].items()
    assert (
        not toxic_texts.keys() & stage_outputs["toxicity"].keys()
        and dirty_texts.items() <= stage_outputs["toxicity"].items()
    )
    assert 400 not in stage_outputs["near_duplicates"]
    assert stage_outputs["repeated_passages"][401] == "<>"
    assert stage_outputs["personal_data"][402] == "Write to [email] now"

    first_segments = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").select("doc_id")
    )
    assert sorted(map(repr, first_segments.collect())) == sorted(
        map(repr, docs.select("doc_id").collect())
    )
