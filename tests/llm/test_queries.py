"""Tests for the corpus queries and pipeline on sample tables, synthetic cases and empty tables."""

import hashlib
import struct
import zlib
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from loanreach.llm import queries
from loanreach.llm.jaccard_join import SHINGLE_GROUPS_SQL
from loanreach.llm.piece_model import get_tokenizer_path
from loanreach.llm.revisits import resolve_revisits
from loanreach.llm.text_measures import TEXT_MEASURES_SQL
from loanreach.llm.warc import parse_records
from loanreach.session import run_concurrently
from loanreach.sources.scratch import literal_table, materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
)
from tests.support import assert_same_rows


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return connection.sql(sql).fetchall()


def join_held_out_with_truth(predictions, ground_truth: pd.DataFrame) -> pd.DataFrame:
    rows = predictions.toArrow().to_pandas()
    assert rows.score.between(0, 1).all() and rows.doc_id.is_unique
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows.doc_id
    ]
    return rows[rows.held_out].merge(ground_truth)


def write_corpus(spark, data_dir: Path, rows: list, labels: list) -> str:
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    literal_table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    literal_table(spark, [], "vec_id long, embedding array<float>").write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return str(data_dir)


def test_shingle_groups_match_sql(spark, sample_dir):
    assert_same_rows(
        queries.shingle_groups(spark, sample_dir),
        run_sql(sample_dir, SHINGLE_GROUPS_SQL),
    )


def test_rule_counts_match_sql_and_predictions_agree_with_labels(spark, sample_dir):
    predictions = queries.rule_verdicts(spark, sample_dir)
    assert_same_rows(
        predictions.select(predictions.columns[:6]),
        run_sql(sample_dir, TEXT_MEASURES_SQL),
    )
    eval_set = (
        predictions.where("NOT base_failed")
        .toArrow()
        .to_pandas()
        .merge(table(sample_dir, "labels"))
    )
    assert (eval_set.kept == eval_set.quality).mean() > 0.98


def test_digests_match_sentencepiece(spark, sample_dir):
    processor = SentencePieceProcessor(model_file=get_tokenizer_path())
    expected = []
    for row in table(sample_dir, "documents").itertuples():
        ids = processor.encode(row.text, add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), processor.decode(ids).encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.piece_digests(spark, sample_dir), expected)


def test_held_out_language_accuracy(spark, sample_dir):
    eval_set = join_held_out_with_truth(
        queries.document_languages(spark, sample_dir), table(sample_dir, "documents")
    )
    assert (eval_set.lang_pred == eval_set.lang).mean() > 0.97


def test_held_out_quality_accuracy(spark, sample_dir):
    eval_set = join_held_out_with_truth(
        queries.quality_scores(spark, sample_dir), table(sample_dir, "labels")
    )
    assert (eval_set.predicted == eval_set.quality).mean() > 0.97


def test_held_out_toxicity_false_positive_rate_and_recall(spark, large_sample_dir):
    eval_set = join_held_out_with_truth(
        queries.toxicity_scores(spark, large_sample_dir),
        table(large_sample_dir, "labels"),
    )
    false_positive_rate, recall = eval_set.groupby("toxic").predicted.mean()
    assert false_positive_rate < 0.01 and recall > 0.9


def test_recall_of_nearest_embeddings(spark, large_sample_dir):
    vectors = np.stack(
        table(large_sample_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    scores = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    exact = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    approximate = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, large_sample_dir).collect()
    }
    assert len(approximate) == len(exact) and len(approximate & exact) >= 0.95 * len(
        exact
    )


def test_each_pipeline_stage_produces_expected_docs(spark, tmp_path):
    rows = [
        (
            i,
            (
                generate_low_quality_text(i // 5)
                if i % 5 == 0
                else generate_prose(i, 20 + i % 7 * 20)
            ),
            "aa",
            "web",
        )
        for i in range(300)
    ]
    rows += [(i, generate_prose(i), "aa", "books") for i in range(300, 330)]
    rows += [
        (400, generate_prose(301).upper().lower(), "aa", "web"),
        (401, generate_prose(302) + " One more.", "aa", "web"),
    ]
    rows += [(*row[:3], "web") for row in EDGE_CASE_ROWS]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(i, min(i % 5, 1), 0) for i in [*range(300), 9006]]
    )

    docs = original = queries.read_table(spark, data_dir, "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append([row.doc_id for row in docs.select("doc_id").collect()])

    clean_ids = {i for i in range(300) if i % 5}
    passing_ids = {
        *(i for i in clean_ids if i % 7 > 1),
        *range(300, 330),
        9006,
        9007,
        None,
    }
    assert set(ids_by_stage[0]) & set(range(300)) == clean_ids
    assert set(ids_by_stage[1]) == passing_ids | {400, 401}
    assert set(ids_by_stage[2]) == passing_ids and len(ids_by_stage[2]) == len(
        passing_ids
    )
    assert set(range(300, 330)) < set(ids_by_stage[3]) <= passing_ids and len(
        set(ids_by_stage[3])
    ) == len(ids_by_stage[3])
    texts = {row[0]: row[1] for row in rows}
    assert {row.doc_id: row.decoded for row in docs.collect()} == {
        doc_id: texts[doc_id] for doc_id in ids_by_stage[3]
    }


def test_empty_tables_produce_no_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [])
    jobs = [
        corpus_pipeline.run,
        queries.token_length_histogram,
        queries.document_languages,
        queries.toxicity_scores,
        queries.nearest_embeddings,
        lambda spark, _: resolve_revisits(
            parse_records(literal_table(spark, [], "record binary"))
        ),
    ]
    counts = run_concurrently(
        spark, [partial(lambda job: job(spark, data_dir).count(), job) for job in jobs]
    )
    assert counts == [0] * len(jobs)


@pytest.mark.parametrize(
    ("query", "predicted"), [(queries.quality_scores, 1), (queries.toxicity_scores, 0)]
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, query, predicted):
    rows = [
        (
            i,
            (
                generate_low_quality_text(i) + " zorx " + generate_prose(i)
                if i % 2
                else generate_prose(i)
            ),
        )
        for i in range(200)
    ]
    labels = [
        (i, 1 - i % 2, i % 2)
        for i in range(200)
        if zlib.crc32(str(i).encode()) % 5 == 0
    ]
    scored = query(spark, write_corpus(spark, tmp_path, rows, labels))
    assert [row.predicted for row in scored.collect()] == [predicted] * 200
