"""Offline recommender jobs: train the latent-factor model and publish its recommendation lists."""

import logging

from pyspark.sql import DataFrame

from matinee.jobs.maintenance import merge_rating_events
from matinee.operators.als import (
    AlsSettings,
    fit_als,
    fold_in_users,
    refit_als,
    tune_als,
)
from matinee.operators.approximate import similar_lists_approx, top_movies_approx
from matinee.operators.dense import find_closest_movies, similar_lists, top_movies
from matinee.operators.lists import pack_lists
from matinee.operators.model import FactorModel
from matinee.sources.store import Change, Store, append, replace
from matinee.tables import (
    CLOSEST_LISTS,
    MOVIE_FACTORS,
    RATINGS,
    SIMILAR_LISTS,
    TUNING_RESULTS,
    USER_FACTORS,
    USER_LISTS,
)

log = logging.getLogger(__name__)

_MODEL_TABLES = (USER_FACTORS, MOVIE_FACTORS)
_CLOSEST_LISTS_LENGTH_KEY = "length:closest_lists"


def read_model(store: Store) -> FactorModel:
    """Read the model's user and movie factors from the store."""
    return FactorModel(*map(store.read, _MODEL_TABLES))


def refresh_offline_recs(
    source: Store,
    target: Store,
    settings: AlsSettings = AlsSettings(),
    approximate: bool = False,
) -> None:
    """Train a model and publish it together with its user recommendations and similar-movie lists."""
    model = fit_als(source.read(RATINGS), settings)
    target.commit(
        *map(replace, _MODEL_TABLES, model),
        _build_user_lists_change(model, approximate),
        _build_similar_lists_change(model.movies, approximate),
    )


def train_model(
    source: Store, target: Store, settings: AlsSettings = AlsSettings()
) -> None:
    """Train the model on all ratings and overwrite the stored factors."""
    target.commit(*map(replace, _MODEL_TABLES, fit_als(source.read(RATINGS), settings)))


def refit_model(
    source: Store, target: Store, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Warm-start from the stored movie factors, overwrite both factor tables and return the error per iteration."""
    model, error_history = refit_als(
        source.read(RATINGS), source.read(MOVIE_FACTORS), settings
    )
    target.commit(*map(replace, _MODEL_TABLES, model))
    return error_history


def tune_model(source: Store, target: Store) -> AlsSettings:
    """Run a grid search, store the held-out error of each grid point and return the best settings."""
    target.commit(replace(TUNING_RESULTS, tune_als(source.read(RATINGS))))
    best = target.read(TUNING_RESULTS).filter("best").first()
    log.info(
        "Best settings: %d factors, regularisation %g, held-out RMSE %s",
        best.factors,
        best.reg,
        best.rmse,
    )
    return AlsSettings(best.factors, best.reg)


def retrain_after_events(
    source: Store, target: Store, settings: AlsSettings = AlsSettings()
) -> None:
    """Merge the rating events and retrain on the result, so new users get their own recommendations."""
    merge_rating_events(source, target)
    model = fit_als(target.read(RATINGS), settings)
    target.commit(*map(replace, _MODEL_TABLES, model), _build_user_lists_change(model))


def add_new_users(
    source: Store, target: Store, settings: AlsSettings = AlsSettings()
) -> None:
    """Fold in users with ratings but no stored factors, appending factors and recommendations without retraining."""
    target.adopt(source, *_MODEL_TABLES)
    model = read_model(target)
    new_users = fold_in_users(source.read(RATINGS), model, settings)
    target.commit(
        append(USER_FACTORS, new_users),
        append(USER_LISTS, pack_lists(top_movies(new_users, model.movies), ["uid"])),
    )


def refresh_user_lists(source: Store, target: Store, approximate: bool = False) -> None:
    """Rebuild each user's top recommendations from the stored model. Already-rated movies are not excluded."""
    target.commit(_build_user_lists_change(read_model(source), approximate))


def refresh_similar_lists(
    source: Store, target: Store, approximate: bool = False, rounded: bool = True
) -> None:
    """Rebuild the similar-movie lists from the stored model, with rounded or full-precision cosine similarities."""
    target.commit(
        _build_similar_lists_change(source.read(MOVIE_FACTORS), approximate, rounded)
    )


def refresh_closest_lists(source: Store, target: Store, num: int) -> None:
    """Rebuild each movie's ``num`` nearest neighbours, used only by pages. The full similar-movie lists are unchanged."""
    target.commit(
        replace(CLOSEST_LISTS, _compute_closest_lists(source, num)),
        progress={_CLOSEST_LISTS_LENGTH_KEY: num},
    )


def get_current_closest_lists(source: Store, num: int) -> DataFrame:
    """Return at least the top ``num`` entries of each neighbour list, recomputing if stale or stored too short."""
    is_reusable = source.is_current(CLOSEST_LISTS, MOVIE_FACTORS) and num <= (
        source.progress(_CLOSEST_LISTS_LENGTH_KEY) or 0
    )
    return (
        source.read(CLOSEST_LISTS)
        if is_reusable
        else _compute_closest_lists(source, num)
    )


def _compute_closest_lists(source: Store, num: int) -> DataFrame:
    return pack_lists(
        find_closest_movies(source.read(MOVIE_FACTORS), num),
        ["mid"],
        "other_mid",
        "sim",
    )


def _build_user_lists_change(model: FactorModel, approximate: bool = False) -> Change:
    top_recs = (top_movies_approx if approximate else top_movies)(
        model.users, model.movies
    )
    return replace(USER_LISTS, pack_lists(top_recs, ["uid"]))


def _build_similar_lists_change(
    movie_factors: DataFrame, approximate: bool, rounded: bool = True
) -> Change:
    lists = (similar_lists_approx if approximate else similar_lists)(
        movie_factors, rounded=rounded
    )
    return replace(SIMILAR_LISTS, lists, clustered=True)
