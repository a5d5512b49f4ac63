"""Tests for content similarity and search, targeting optimisations that the reference SQL does not use."""

import math
import random
from itertools import product
from pathlib import Path

import pytest
from matinee.operators import lists
from matinee.plans import search as plans
from matinee.plans.search_sql import FUZZY_GENRE_SEARCH, MORE_LIKE_THIS, TEXT_SEARCH
from matinee.tables import MOVIES, PAGE_REQUESTS, TAGS
from tests.awkward_site import write_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql


def movie(
    mid: int, name: str = "", description: str = "", genres: str | None = None
) -> tuple:
    return (mid, name, description, None, None, None, None, genres, None, None)


def requests(route: str, queries: list[str]) -> list[tuple]:
    return [
        (request_id, route, None, None, query, None, 0)
        for request_id, query in enumerate(queries)
    ]


def test_text_search_is_exact_when_matches_far_exceed_result_limit(spark, tmp_path):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(40)]
    weights = [1 / (n + 1) ** 1.5 for n in range(40)]

    def generate_text(max_words: int) -> str:
        return " ".join(rng.choices(words, weights, k=rng.randint(1, max_words)))

    tables = {
        MOVIES: [movie(mid, generate_text(3), generate_text(25)) for mid in range(700)],
        PAGE_REQUESTS: requests(
            "search", [generate_text(6) for _ in range(80)] + [" ".join(words)]
        ),
        TAGS: [],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(plans.text_search(spark, data_dir), TEXT_SEARCH, data_dir)


def test_fuzzy_search_finds_all_words_within_max_edit_distance(spark, tmp_path):
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("aя", repeat=length)
    ]
    tables = {
        MOVIES: [movie(mid, genres=word) for mid, word in enumerate(words)],
        PAGE_REQUESTS: requests("genres", [*words, "a🎬a", "a" * 400]),
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(
        plans.fuzzy_genre_search(spark, data_dir), FUZZY_GENRE_SEARCH, data_dir
    )


@pytest.mark.parametrize("site", ["sample", "awkward"])
def test_more_like_this_approx_has_high_recall(spark, data_root, awkward_dir, site):
    data_dir = str(data_root / "sf0.01") if site == "sample" else awkward_dir
    exact_pairs = {row[:2] for row in run_sql(MORE_LIKE_THIS, data_dir)[1]}
    approx_pairs = {
        row[:2]
        for row in collect_sorted_rows(plans.more_like_this_approx(spark, data_dir))
    }
    assert len(approx_pairs & exact_pairs) >= 0.9 * len(exact_pairs)
