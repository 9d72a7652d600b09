"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All but the last preserve the ``documents`` columns.
"""

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.llm import (
    jaccard_join,
    line_dedup,
    mixing,
    packing,
    quality,
    text_classifier,
)
from jewelcase.llm.queries import (
    MAX_TOKENS,
    MIX_CONFIG,
    SITES,
    tokenize_documents,
    table,
)
from jewelcase.scratch import create_scratch_folder
from jewelcase.session import build_session
from jewelcase.sources.folders import Folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all null or blank ones."""
    classifier = text_classifier.fit(docs, table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, classifier, SITES)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars``. Keeps every row; null text becomes empty."""
    doc = F.col("doc").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length("kept_text").cast("long"))
    return line_dedup.dedup_lines(docs).select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of similar documents, duplicate rows or blank texts."""
    return jaccard_join.drop_similar(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including a null source, to its target share of words."""
    return mixing.mix(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token chunks, with their ids, into sequences. Null text counts as empty."""
    return packing.pack(tokenize_documents(docs), MAX_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result as Parquet for the next stage.

    Each stage writes to a new folder in ``output`` (a scratch folder by default) and, on success,
    records that folder in a ``STAGE.done`` marker. Rerunning with the same ``output`` resumes after
    the last completed stage. Raises ``ValueError`` if ``output`` was built from different tables.
    """
    root = Folder(spark, output or create_scratch_folder(spark, "pipeline"))
    docs = table(spark, sf_dir, "documents")
    _validate_or_record_inputs(root, str(sf_dir).rstrip("/"))
    for name, stage in STAGES:
        if not root.last_name(f"{name}.done"):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(root.child(attempt_dir).uri)
            root.create_text(f"{name}.done", attempt_dir)
        docs = spark.read.parquet(root.child(root.read_text(f"{name}.done")).uri)
    return docs


def _validate_or_record_inputs(root: Folder, input_dir: str) -> None:
    """Record or validate the input path, so a run never resumes from another corpus's output."""
    if not root.last_name("input.txt"):
        root.create_text("input.txt", input_dir)
    if (recorded_dir := root.read_text("input.txt")) != input_dir:
        raise ValueError(
            f"{root.uri} holds the stages of {recorded_dir}, not of {input_dir}."
        )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
