"""Corpus preprocessing pipeline: two quality filters, near-duplicate removal, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the input directory. All but the last preserve
the input schema. Null and empty texts are dropped no later than the rule-based filter. Near-duplicate removal
also removes exact duplicate rows, but retains rows with a null id because they can't be matched. A null
source is treated as a separate source, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from loanreach.llm.jaccard_join import drop_near_duplicates
from loanreach.llm.mixing import MixConfig, mix_sources
from loanreach.llm.pieces import encode_texts
from loanreach.llm.quality_ranker import drop_low_quality
from loanreach.llm.quality_rules import drop_by_rules
from loanreach.llm.queries import read_table, train_ranker
from loanreach.sources.scratch import new_scratch_path, scratch_space

# Upsampling would reintroduce duplicates, so balance the sources by downsampling the large ones.
MIX_CONFIG = MixConfig(budget_share=0.85, max_epochs=1.0)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, train_ranker(spark, sf_dir))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and those the combined rules classify as likely low quality."""
    return drop_by_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per connected component of near-duplicates (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the configured token budget, upweighting small sources."""
    return mix_sources(docs, MIX_CONFIG).select("document.*")


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token ids, their byte offsets and the decoded text."""
    return encode_texts(docs, keep=["doc_id", "source"], decoded=True)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
