"""Tests that run the pipeline stages in order on synthetic cases, and the built-in queries on a full export.

The toxic word and the password are fake test data.
"""

import random
from itertools import batched

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daymend.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, ids_of, generate_text
from tests.support import bag, make_df


def write_export(spark, export_dir, rows, labels):
    docs = documents(spark, rows, clashing=["score", "locator", "ids"]).withColumn(
        "n_chars", F.length("text")
    )
    docs.write.parquet(f"{export_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{export_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{export_dir}/documents.parquet")


def test_each_stage_drops_or_transforms_expected_documents(
    spark, tmp_path, library_ids
):
    rng = random.Random(0)
    clean = [(n, generate_text(rng, 70)) for n in range(100)]
    toxic = [
        (n, f"{generate_text(rng, 30)} snarfle {generate_text(rng, 30)} snarfle")
        for n in range(100, 140)
    ]
    injected = [
        (200, clean[1][1].replace(" ", "", 1)),
        (201, clean[2][1] + " more"),
        (202, "password=hunter22 stays"),
    ]
    injected.append((203, generate_text(rng, 30_000, 10**5)))
    labels = [(n, 1, int(n >= 100)) for n in range(130)]
    docs = write_export(
        spark, tmp_path, [*clean, *toxic, *injected, *EDGE_CASE_ROWS], labels
    )

    dropped_ids = {
        "toxicity": range(100, 140),
        "exact_dedup": [200, 901, 902, None, 905],
        "near_dedup": [201],
        "secrets": [],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == before.dtypes
        assert bag(before.select("doc_id")) - bag(docs.select("doc_id")) == bag(
            (n,) for n in dropped_ids[name]
        )
    assert bag(docs.filter("doc_id = 202").select("text", "n_chars")) == bag(
        [("password=[SECRET] stays", 23)]
    )

    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bag((row.doc_id, ids_of(row.ids)) for row in chunks) == bag(
        (row.doc_id, chunk)
        for row in docs.collect()
        for chunk in batched(library_ids(row.text), 4096)
    )


def test_empty_export_produces_no_chunks(spark, tmp_path):
    write_export(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_on_held_out_documents(spark, data_root, query, label):
    data_dir = str(data_root / "sf0.01")
    held_out = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    assert (
        held_out.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        >= 0.95
    )
