"""Run the corpus operators with production settings on a directory of ``NAME.parquet`` tables.

Each ``*_SQL`` constant is a DuckDB reference for the exact columns of the preceding query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.llm import (
    chat,
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    language_model,
    line_dedup,
    mixing,
    packing,
    quality,
    secret_scan,
    text_classifier,
    tokens,
)
from jewelcase.scratch import create_scratch_folder

MIX_CONFIG = mixing.MixConfig(mixing.cyclic_weights([5, 2, 1]))
# Documents have no URL, so use the source as the host and the language as the path.
SITES = quality.Sites(host="source", path="lang")
TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokens.tokenize_and_split(docs, tokenizer_file, MAX_TOKENS, by_word=True)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized mix."""
    return mixing.plan_mix(table(spark, data_dir, "documents"), MIX_CONFIG).drop(
        "row_hash"
    )


MIX_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source,
        len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER scarcer, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER scarcer, 0)) AS level
    FROM sources
    WINDOW scarcer AS (
        ORDER BY source_size / weight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT doc_id, size, source_size,
    least(weight * (SELECT max(level) FROM levels), 3 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and links at a Jaccard threshold of 0.8 on word 5-grams."""
    return jaccard_join.join_similar(table(spark, data_dir, "documents")).drop(
        "row_hash"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation and render it as ChatML."""
    return chat.format_chats(table(spark, data_dir, "conversations"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that deduplication drops from each document and hash the remaining text."""
    return line_dedup.dedup_lines(table(spark, data_dir, "documents")).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT row_no, doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM (SELECT DISTINCT line_key, doc_id FROM keyed)
    WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(*) >= 5
), judged AS (
    SELECT keyed.*, repeated.line_key IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN repeated ON keyed.line_key = repeated.line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans, treating each source as an owner and each document as a repository."""
    base_findings = F.filter("findings", lambda finding: finding["is_base"])

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return secret_scan.scan(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_findings("kind", pattern.name)
            for pattern in secret_scan.BASE_PATTERNS
        ),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "shared", "example", "placeholder")
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a packed sequence and its token id checksum."""
    pieces = tokenize_documents(table(spark, data_dir, "documents"))
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), MAX_TOKENS
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model with 20% of the documents held out, then score every document."""
    docs = table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = language_model.train(
        docs.where(~is_held_out), create_scratch_folder(spark, "model")
    )
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return exact_dedup.find_exact_duplicates(table(spark, data_dir, "documents")).drop(
        "row_hash"
    )


EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, row_number() OVER ranked = 1 AS kept,
    sha256(content) AS text_sha256
FROM normalised WINDOW ranked AS (PARTITION BY content ORDER BY size DESC, doc_id NULLS LAST)
"""


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component at a cosine threshold of 0.95."""
    return embedding_dedup.find_similar_vectors(table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and return each document's quality score and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    classifier = text_classifier.fit(docs, table(spark, data_dir, "labels"))
    return quality.score_quality(docs, classifier, SITES).drop("row_hash")
