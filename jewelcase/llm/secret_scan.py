"""Detect credentials in text and classify them by how widely they occur in the corpus.

A value seen across many owners and repositories is treated as a documentation example. One that
looks random and has a single owner is probably live. Only DataFrame functions are used. Texts are
read once and never shuffled, and values are stored and shuffled only as hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jewelcase.llm import frames
from jewelcase.operators.skew import lookup
from jewelcase.scratch import materialize_as_table


@dataclass(frozen=True)
class SecretPattern:
    """A credential regex. A valid match captures at least ``min_length`` characters in ``group``."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Credential patterns that are always reported.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
# Broader patterns, reported only if the value looks live and is not widely copied.
EXTRA_PATTERNS = (
    SecretPattern(
        "prefixed", r"(?:gh[opsu]_|glpat-|xox[abp]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}"
    ),
    SecretPattern("bearer", r"Bearer\x20([A-Za-z0-9+/_.=-]{16,})", group=1),
    SecretPattern("url", r"://[^\s:/@]+:([^\s:/@]{6,})@", group=1),
    SecretPattern(
        "private_key", r"PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})-----END", group=1
    ),
    SecretPattern(
        "opaque",
        r"""["']((?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{24,}+=*)["']""",
        group=1,
    ),
)
SECRET_PATTERNS = BASE_PATTERNS + EXTRA_PATTERNS
# Substrings that indicate a placeholder rather than a real credential.
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|redacted|password|your|xxxx|12345678"
MIN_DISTINCT_CHARACTERS = 6


def scan(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by start and then kind.

    Each finding contains its ``kind``, the ``start`` and exclusive ``end`` of the full match in
    code points, ``is_base``, ``value_sha256``, the value's ``n_owners`` and ``n_repositories``
    counts, and a ``verdict``:

    - ``example``: meets both ``min_example_owners`` and ``min_example_repositories``;
    - ``placeholder``: less common, but does not look like a real credential;
    - ``live``: looks real and has a single owner;
    - ``shared``: looks real and has a few owners, which is typical of a leaked credential.

    Matches of the same kind are leftmost and non-overlapping. Extra patterns are reported only as
    ``live`` or ``shared``, and only if they do not overlap a base finding with the same value.

    Null or empty texts have no findings. Null owners or repositories count as one unknown owner or
    repository, and null ids are passed through. Duplicate rows are all returned but do not increase
    the counts. Other columns are ignored; empty input produces empty output.
    """
    scanned = materialize_as_table(
        docs.select(
            "doc_id",
            F.xxhash64(owner_col).alias("owner"),
            F.xxhash64(repository_col).alias("repository"),
            F.concat(*map(_extract_matches, range(len(SECRET_PATTERNS)))).alias(
                "matches"
            ),
        ).withColumn("row_no", F.monotonically_increasing_id())
    )
    matches = scanned.select("row_no", "owner", "repository", F.inline("matches"))
    candidates = lookup(_locate_matches(matches), _holders(matches), ["value_sha256"])

    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    classified = candidates.withColumns(
        {
            "verdict": verdict,
            "kind": F.lit([pattern.name for pattern in SECRET_PATTERNS])[
                F.col("kind_no")
            ],
        }
    ).where("is_base OR verdict IN ('live', 'shared')")

    finding = F.struct(
        "kind",
        "start",
        "end",
        "is_base",
        "value_sha256",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "kind_no", finding.alias("finding")))
    )
    findings_by_row = classified.groupBy("row_no").agg(
        sorted_findings["finding"].alias("findings")
    )
    joined = scanned.select("row_no", "doc_id").join(findings_by_row, "row_no", "left")
    return joined.select("doc_id", F.coalesce("findings", F.array()).alias("findings"))


def _extract_matches(kind_no: int) -> Column:
    """Extract all matches of one pattern, each with the gap length since the previous match."""
    secret_pattern = SECRET_PATTERNS[kind_no]
    text = frames.text_or_empty()
    parts = F.arrays_zip(
        F.split(text, secret_pattern.pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(secret_pattern.pattern), 0).alias("whole"),
        F.regexp_extract_all(
            text, F.lit(secret_pattern.pattern), secret_pattern.group
        ).alias("value"),
    )

    def build_match_struct(part: Column, match_no: Column) -> Column:
        return F.struct(
            F.lit(kind_no).alias("kind_no"),
            match_no.alias("match_no"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["value"]) >= secret_pattern.min_length).alias("counts"),
            F.sha2(part["value"], 256).alias("value_sha256"),
            _is_likely_secret(part["value"]).alias("looks_live"),
        )

    matches = F.filter(parts, lambda part: part["whole"].isNotNull())
    return F.when(
        text.rlike(secret_pattern.pattern), F.transform(matches, build_match_struct)
    ).otherwise(F.array())


def _is_likely_secret(value: Column) -> Column:
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return (
        has_enough_distinct_chars
        & value.rlike("[0-9]|[A-Za-z][A-Z]")
        & ~value.rlike(PLACEHOLDER)
    )


def _locate_matches(matches: DataFrame) -> DataFrame:
    """Return valid matches with their offsets. Each window partition is limited to one text."""
    match_window = Window.partitionBy("row_no", "kind_no").orderBy("match_no")
    spans = (
        matches.repartition("row_no")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(match_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("is_base", F.col("kind_no") < len(BASE_PATTERNS))
        .where("counts")
    )
    value_window = Window.partitionBy("row_no", "value_sha256")
    prev_base_end = F.max(F.when(F.col("is_base"), F.col("end"))).over(
        value_window.orderBy("start")
    )
    next_base_start = F.min(F.when(F.col("is_base"), F.col("start"))).over(
        value_window.orderBy(F.desc("start"))
    )
    overlaps_base = (prev_base_end > F.col("start")) | (next_base_start < F.col("end"))
    return spans.withColumn("is_known", overlaps_base).where(
        "is_base OR is_known IS NOT TRUE"
    )


def _holders(matches: DataFrame) -> DataFrame:
    """Count the owners and repositories of each value, aggregating one level at a time."""
    locations = (
        matches.where("counts").select("value_sha256", "owner", "repository").distinct()
    )
    per_owner_counts = locations.groupBy("value_sha256", "owner").agg(
        F.count("*").alias("n_repositories")
    )
    return per_owner_counts.groupBy("value_sha256").agg(
        F.count("*").alias("n_owners"), F.sum("n_repositories").alias("n_repositories")
    )
