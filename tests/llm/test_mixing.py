import re

import numpy as np
import pytest
from pyspark.sql.functions import length, trim

from loanreach.llm.mixing import MixConfig, choose_exponent, mix_sources
from loanreach.sources.scratch import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.support import assert_same_rows, executed_plan

SOURCE_TOKEN_COUNTS = np.array([10**9, 3 * 10**7, 10**7, 10**6])


def weights(token_counts: np.ndarray, exponent: float) -> np.ndarray:
    return token_counts**exponent / np.sum(token_counts**exponent)


def exponent_for(spark, config: MixConfig) -> float:
    return choose_exponent(
        literal_table(spark, zip(SOURCE_TOKEN_COUNTS.tolist()), "source_tokens long"),
        config,
    )


def test_exponent_matches_target_entropy_unless_sources_are_already_balanced(spark):
    source_weights = weights(
        SOURCE_TOKEN_COUNTS,
        exponent_for(spark, MixConfig(target_entropy=0.8, max_epochs=1000)),
    )
    assert 0.8 <= -np.sum(source_weights * np.log(source_weights)) / np.log(4) < 0.8001
    assert exponent_for(spark, MixConfig(target_entropy=0.05)) == 1


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    source_weights = weights(
        SOURCE_TOKEN_COUNTS,
        exponent_for(spark, MixConfig(budget_share=0.5, max_epochs=3)),
    )
    assert (
        2.999
        < np.max(source_weights * 0.5 * SOURCE_TOKEN_COUNTS.sum() / SOURCE_TOKEN_COUNTS)
        <= 3
    )


def test_samples_each_source_by_block_up_to_its_token_budget(spark):
    sources = ["web"] * 700 + ["books"] * 100 + [None] * 60
    docs = make_documents_df(
        spark,
        [
            (i, generate_prose(i, 1 + i % 30), None, source)
            for i, source in enumerate(sources)
        ],
    )
    config = MixConfig(budget_share=1.0, target_entropy=0.9, block_docs=5)
    mix = (
        mix_sources(docs, config)
        .select("document.doc_id", "document.source", "*")
        .drop("document")
    )
    assert not re.search("Python|Arrow", executed_plan(mix))
    samples = (
        mix.toArrow().to_pandas().fillna({"source": "none"}).sort_values("token_offset")
    )

    token_counts = {
        name
        or "none": sum(1 + i % 30 for i, source in enumerate(sources) if source == name)
        for name in set(sources)
    }
    source_weights = dict(
        zip(
            token_counts,
            weights(np.array(list(token_counts.values())), samples.exponent.iloc[0]),
        )
    )
    for name, stream in samples.groupby("source"):
        assert (
            abs(
                stream.n_tokens.sum()
                - source_weights[name] * sum(token_counts.values())
            )
            <= 15.5
        )
        assert stream.token_offset.tolist() == [0, *stream.n_tokens.cumsum()[:-1]]
        assert (
            stream.epoch.tolist()
            == (stream.token_offset // token_counts[name]).tolist()
        )
        assert not stream.duplicated(["epoch", "doc_id"]).any()
        block_keys = stream[["epoch", "block"]]
        assert (block_keys != block_keys.shift()).any(axis=1).sum() == len(
            block_keys.drop_duplicates()
        )
    first_epoch, second_epoch = (
        samples.query(f"source == 'none' and epoch == {epoch}").doc_id.tolist()
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    repartitioned_mix = mix_sources(docs.repartition(7), config).select(
        "document.doc_id", "token_offset"
    )
    assert_same_rows(
        repartitioned_mix, samples[["doc_id", "token_offset"]].values.tolist()
    )


def test_handles_edge_case_rows_with_custom_token_counts(spark):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "a b", None, None)])
    mix = mix_sources(
        docs, MixConfig(budget_share=2, target_entropy=0), length(trim("text"))
    ).select("document.*")
    assert mix.dtypes == docs.dtypes
    assert_same_rows(
        mix.select("doc_id"), zip([1, 9003, 9004, 9005, 9006, 9007, 9007, None] * 2)
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="No mix"):
        MixConfig(budget_share=2, max_epochs=1)
