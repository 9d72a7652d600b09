import math

import numpy as np
import pytest

from jewelcase.llm import queries
from jewelcase.llm.embedding_dedup import find_similar_vectors
from jewelcase.operators.skew import MAX_GROUP_ROWS_KEY
from tests.llm.corpus import (
    classes_by_brute_force,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support.frames import assert_same_rows, make_df, settings

COLUMNS = ["vec_id", "component_id", "n_links", "kept"]


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>").repartition(3)
    )


def brute_force_components(rows: list[tuple]) -> list[tuple]:
    def normalize(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)

    unit_vectors = [normalize(row[1]) for row in rows]
    components = classes_by_brute_force(
        [row[0] for row in rows],
        lambda a, b: len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.95,
    )
    return [(*row, row[0] == row[1]) for row in components]


def crowd() -> list[tuple]:
    rng = np.random.default_rng(0)
    centroid = rng.standard_normal(16)
    cluster = [centroid + rng.standard_normal(16) * 0.05 * (i % 6) for i in range(150)]
    arc = [[math.cos(i / 4), math.sin(i / 4), 0] for i in range(12)]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [0.0] * 3,
        [1.0, None, 0.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
    ]
    edge_cases += [
        [0, 0, 1e300],
        [0, 0, 1e-300],
        [0, 0, -1.0],
        [1.0, 0.0],
        [1.0],
        [2.5],
    ]
    rows = [*enumerate([*map(list, cluster), *arc, *edge_cases])]
    return [*rows, rows[5], (None, [3.0, 0.1]), (None, None), (5, [0.0, 9.0])]


def test_query_matches_brute_force(spark, small_dir):
    result_df = queries.similar_vectors(spark, small_dir)
    assert_same_rows(
        result_df.select(COLUMNS),
        brute_force_components(read_parquet_rows(small_dir, "embeddings")),
    )


@pytest.mark.parametrize("conf", [{}, {MAX_GROUP_ROWS_KEY: "24"}])
def test_links_and_components_are_independent_of_tile_size(spark, conf):
    with settings(spark, conf):
        result_df = find_similar_vectors(
            make_embeddings_df(spark, crowd()), recall=1 - 1e-9
        )
        assert_same_rows(result_df.select(COLUMNS), brute_force_components(crowd()))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, rows = np.random.default_rng(1), []
    for i in range(1000):
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        cosine = 0.950001 if i % 2 else 0.949999
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(i, base.tolist()), (i + 1000, rotated.tolist())]
    linked_rows = (
        find_similar_vectors(make_embeddings_df(spark, rows))
        .where("n_links > 0")
        .collect()
    )
    assert len(linked_rows) >= 990 and all(row.vec_id % 2 for row in linked_rows)


def test_empty_input(spark):
    assert find_similar_vectors(make_embeddings_df(spark, [])).collect() == []
