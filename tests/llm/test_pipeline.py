import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.llm import queries
from playmart.llm.corpus import SCHEMAS, read_corpus_table
from playmart.storage.scratch import materialize
from playmart.storage.tables import create_small_df
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose


def write_tables(spark, data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        create_small_df(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no_rows"))


@pytest.mark.parametrize("query", [*queries.JOBS, corpus_pipeline.run])
def test_empty_tables_produce_empty_result(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


def test_each_stage_removes_only_its_target_content(large, tmp_path):
    clean = {seed: generate_prose(seed, 200) for seed in range(300)}
    item = generate_prose(700, 20)
    passage = " ".join(clean[1].split()[20:90])
    low_quality = {
        seed: " | ".join(generate_prose(seed, 200).split()) for seed in range(400, 450)
    }
    injected = {
        500: clean[0],
        501: f"{generate_prose(501, 90)} {passage}",
        502: f"{generate_prose(502, 150)} {item}",
    }
    labels = [(seed, 1, 0) for seed in range(0, 300, 2)]
    data_dir = write_tables(large, tmp_path, labels=labels, benchmark=[(1, item)])

    docs = source = make_documents_df(large, (clean | low_quality | injected).items())
    texts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(large, docs, data_dir))
        assert docs.dtypes == source.dtypes
        texts_by_stage.append(dict(docs.select("doc_id", "text").collect()))
    assert texts_by_stage[0] == clean | injected
    assert (
        texts_by_stage[1].keys()
        == texts_by_stage[2].keys()
        == clean.keys() | {501, 502}
    )
    assert (
        texts_by_stage[3].pop(501) in generate_prose(501, 90)
        and texts_by_stage[3] == clean
    )
    packed = corpus_pipeline.STAGES[-1][1](large, docs, data_dir)
    assert {row.doc_id for row in packed.collect()} == clean.keys() | {501}


@pytest.mark.parametrize(
    ("stage", "rows"),
    [
        ("quality", 15),
        ("near_duplicates", 8),
        ("repeated_passages", 13),
        ("decontamination", 15),
        ("packing", 15),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, no_rows_dir, stage, rows):
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, make_documents_df(spark, make_edge_case_rows()), no_rows_dir
    )
    assert (result.where("start = 0") if stage == "packing" else result).count() == rows


def test_classifiers_agree_with_sample_labels(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    quality = queries.quality_selection(spark, sample_dir).join(labels, "doc_id")
    toxicity = (
        queries.toxicity_scores(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    assert quality.agg(F.expr("avg(int(int(selected) = quality))")).first()[0] > 0.97
    assert toxicity.agg(F.expr("avg(int(predicted = toxic))")).first()[0] > 0.95
