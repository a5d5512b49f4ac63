"""Command-line interface: ``matinee JOB --source FOLDER --target FOLDER``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame

from matinee.jobs import (
    content,
    exchange,
    load,
    maintenance,
    offline,
    pages,
    search,
    serving,
    site,
    statistics,
)
from matinee.operators.als import AlsSettings
from matinee.operators.content import GENRE_BUCKETS, ContentSimilarity, genre_weights
from matinee.operators.live import ListSimilarity, Similarity
from matinee.operators.rating_log import format_payload_lines
from matinee.session import build_session
from matinee.sources.delivery import FILE_NAMES
from matinee.sources.endpoints import Endpoint
from matinee.sources.feeds import read_feed, read_stream
from matinee.sources.store import Store, replace
from matinee.streaming.chain import start_live_site
from matinee.streaming.log import start_log_filter, start_log_parser
from matinee.streaming.ratings import start_history, start_rating_intake
from matinee.streaming.recommender import (
    start_log_recommender,
    start_payload_recommender,
    start_recommender,
)
from matinee.streaming.requests import start_account_intake, start_tag_intake
from matinee.streaming.runner import await_all
from matinee.streaming.site import start_all_changes
from matinee.streaming.statistics import start_hot_movies, start_movie_statistics
from matinee.tables import (
    CHANGE_REQUESTS,
    MOVIES,
    RATING_EVENTS,
    RATING_PAYLOADS,
    SERVICE_LOG,
    Table,
)


def run_query(source: Store, target: Store, name: str, save: bool) -> None:
    """Run a named query from matinee.plans, such as search.text_search, and show or save its result."""
    module_name, function_name = name.split(".")
    result = getattr(import_module(f"matinee.plans.{module_name}"), function_name)(
        source.spark, source.root
    )
    if save:
        table = Table(f"result_of_{function_name}", result.schema.toNullable().toDDL())
        target.commit(replace(table, result))
        print(*target.paths(table))
    else:
        result.show()


def export_to_serving(source: Store, target: Store, to: Endpoint) -> None:
    """Export the statistics and lists used by the site to a serving store."""
    serving.export_collections(source, to)


# Maps each command to its job function and that function's argument names, excluding ``target``.
BATCH_JOBS = {
    "load": (load.load_delivery, "source", "strict", "last_line_wins", "milliseconds"),
    "load-file": (load.load_file, "source", "file_name", "strict", "milliseconds"),
    "validate": (load.validate_delivery, "source"),
    "statistics": (statistics.refresh_statistics, "source"),
    "offline": (offline.refresh_offline_recs, "source", "settings", "approximate"),
    "train": (offline.train_model, "source", "settings"),
    "refit": (offline.refit_model, "source", "settings"),
    "retrain": (offline.retrain_after_events, "source", "settings"),
    "add-users": (offline.add_new_users, "source", "settings"),
    "tune": (offline.tune_model, "source"),
    "user-lists": (offline.refresh_user_lists, "source", "approximate"),
    "similar-lists": (offline.refresh_similar_lists, "source", "approximate"),
    "closest-lists": (offline.refresh_closest_lists, "source", "num"),
    "content": (content.refresh_content_lists, "source", "buckets", "length"),
    "search-documents": (search.rebuild_documents, "source"),
    "search-index": (search.rebuild_index, "source"),
    "home-feed": (pages.refresh_home_feed, "source"),
    "home-pages": (pages.refresh_home_pages, "source"),
    "shelves": (pages.refresh_personal_shelves, "source", "num"),
    "detail-pages": (pages.refresh_detail_pages, "source"),
    "merge-ratings": (maintenance.merge_rating_events, "source"),
    "deduplicate-ratings": (maintenance.deduplicate_ratings, "source"),
    "rewrite-ratings": (maintenance.rewrite_ratings, "source"),
    "append-tags": (maintenance.append_posted_tags, "source"),
    "update-accounts": (maintenance.update_accounts, "source"),
    "remove": (maintenance.apply_removals, "source"),
    "anonymize": (maintenance.anonymize_accounts, "source"),
    "compact": (maintenance.compact_store,),
    "import-neighbours": (exchange.import_neighbours, "source"),
    "export-neighbours": (exchange.export_neighbours, "source"),
    "export-log": (exchange.export_rating_log, "source"),
    "export": (export_to_serving, "source", "to"),
    "nightly": (site.refresh_nightly, "source", "run"),
    "bring-up": (site.bring_up_site, "source", "run"),
    "query": (run_query, "source", "name", "save"),
}
STREAMING_JOBS = {
    "filter-log": (start_log_filter, "log", "sink"),
    "parse-log": (start_log_parser, "log", "sink"),
    "history": (start_history, "events"),
    "rating-intake": (start_rating_intake, "events", "source", "sink"),
    "tag-intake": (start_tag_intake, "requests", "source"),
    "account-intake": (start_account_intake, "requests", "source"),
    "recommend": (start_recommender, "events", "source", "similarity", "model"),
    "recommend-from-log": (
        start_log_recommender,
        "log",
        "source",
        "similarity",
        "model",
    ),
    "recommend-from-payloads": (
        start_payload_recommender,
        "payloads",
        "similarity",
        "model",
    ),
    "live-site": (
        start_live_site,
        "events",
        "source",
        "similarity",
        "log_feed",
        "payload_feed",
    ),
    "movie-statistics": (start_movie_statistics, "events", "source"),
    "hot-movies": (start_hot_movies, "log"),
    "all-changes": (start_all_changes, "events", "requests", "source", "similarity"),
}


class _ParseEndpoint(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        source_format, *options = values
        if not all("=" in option for option in options):
            parser.error(
                f"{option_string} takes a format and then options of the form KEY=VALUE"
            )
        setattr(
            namespace,
            self.dest,
            Endpoint(source_format, dict(option.split("=", 1) for option in options)),
        )


_FLAG_KWARGS = {"action": "store_true"}
_ENDPOINT_KWARGS = {
    "action": _ParseEndpoint,
    "nargs": "+",
    "metavar": ("FORMAT", "KEY=VALUE"),
}

# Maps each job argument to the CLI options it is built from.
_OPTIONS = {
    "strict": {
        "--strict": _FLAG_KWARGS
        | {"help": "stop at a malformed line instead of setting it aside"}
    },
    "last_line_wins": {
        "--last-line-wins": _FLAG_KWARGS
        | {"help": "keep one line per movie id and username"}
    },
    "milliseconds": {
        "--milliseconds": _FLAG_KWARGS
        | {"help": "the files give times in milliseconds"}
    },
    "file_name": {"--file-name": {"choices": FILE_NAMES, "required": True}},
    "approximate": {
        "--approximate": _FLAG_KWARGS
        | {"help": "accept a few misses instead of weighing every pair"}
    },
    "buckets": {
        "--buckets": {
            "type": int,
            "default": GENRE_BUCKETS,
            "help": "0 compares genre words exactly",
        }
    },
    "length": {"--length": {"type": int, "help": "entries per list; all by default"}},
    "run": {
        "--run": {
            "required": True,
            "help": "a name for the run; give it again to resume",
        }
    },
    "name": {"name": {"metavar": "MODULE.QUERY"}},
    "save": {
        "--save": _FLAG_KWARGS
        | {"help": "store the whole result in the target and print its folder"}
    },
    "model": {"--model": {"help": "a label to store with the lists"}},
    "settings": {
        "--factors": {"type": int, "default": AlsSettings.factors},
        "--reg": {"type": float, "default": AlsSettings.reg},
        "--iterations": {"type": int, "default": AlsSettings.iterations},
        "--seed": {"type": int, "default": AlsSettings.seed},
    },
    "similarity": {
        "--similarity": {"choices": ("lists", "genres"), "default": "lists"}
    },
    "log": {
        "--log": _ENDPOINT_KWARGS | {"help": "the source of the log's lines"},
        "--payloads": _FLAG_KWARGS
        | {"help": "read the bare payloads that filter-log forwards"},
    },
    "events": {
        "--events": _ENDPOINT_KWARGS | {"help": "the source of the rating events"}
    },
    "requests": {
        "--requests": _ENDPOINT_KWARGS | {"help": "the source of the change requests"}
    },
    "payloads": {
        "--payloads": _ENDPOINT_KWARGS
        | {"help": "the source of the payloads that filter-log forwards"}
    },
    "to": {
        "--to": _ENDPOINT_KWARGS
        | {"required": True, "help": "the serving store, such as: json path=/serving"}
    },
    "num": {
        "--num": {
            "type": int,
            "default": pages.EXPLORE_LIST_LENGTH,
            "help": "entries per shelf or list",
        }
    },
    "sink": {
        "--sink": _ENDPOINT_KWARGS
        | {"help": "where to write; a folder of the target by default"}
    },
    "log_feed": {
        "--log-feed": _ENDPOINT_KWARGS
        | {"help": "the feed from the intake to the filter"}
    },
    "payload_feed": {
        "--payload-feed": _ENDPOINT_KWARGS
        | {"help": "the feed from the filter to the recommender"}
    },
    "live": {
        "--live": _FLAG_KWARGS | {"help": "keep running, in batches of two seconds"},
        "--feeds": {
            "metavar": "FOLDER",
            "help": "where the feeds arrive; the source by default",
        },
        "--files-per-batch": {
            "type": int,
            "help": "bound each batch while catching up",
        },
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    spark = build_session(f"matinee {args.command}")
    source = Store(spark, args.source)
    target = Store(spark, args.target or args.source)
    factories = _build_argument_factories(args, source)
    job_kwargs = {
        name: factories[name]() if name in factories else getattr(args, name)
        for name in args.arguments
    }
    result = args.job(target=target, **job_kwargs)
    if args.command in STREAMING_JOBS:
        await_all(*result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matinee", description="The data jobs of a film rating site."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    streaming_jobs = {name: (*job, "live") for name, job in STREAMING_JOBS.items()}
    for name, (job, *arg_names) in (BATCH_JOBS | streaming_jobs).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job, arguments=arg_names)
        subparser.add_argument(
            "--source",
            required=True,
            metavar="FOLDER",
            help="the tables or files to read",
        )
        subparser.add_argument(
            "--target",
            metavar="FOLDER",
            help="the store to write; the source by default",
        )
        for arg_name in arg_names:
            for flag, flag_kwargs in _OPTIONS.get(arg_name, {}).items():
                subparser.add_argument(flag, **flag_kwargs)
    return parser


def _build_argument_factories(
    args: argparse.Namespace, source: Store
) -> dict[str, Callable[[], object]]:
    def read_input_stream(table: Table, option: str) -> DataFrame:
        if endpoint := getattr(args, option):
            return read_stream(source.spark, endpoint, table)
        return read_feed(
            Store(source.spark, args.feeds or source.root), table, args.files_per_batch
        )

    def read_log_stream() -> DataFrame:
        return (
            format_payload_lines(read_input_stream(RATING_PAYLOADS, "log"))
            if args.payloads
            else read_input_stream(SERVICE_LOG, "log")
        )

    def build_similarity() -> Similarity:
        if args.similarity == "genres":
            return ContentSimilarity(genre_weights(source.read(MOVIES)))
        return ListSimilarity(pages.get_movie_lists(source))

    return {
        "source": lambda: source,
        "settings": lambda: AlsSettings(
            args.factors, args.reg, args.iterations, args.seed
        ),
        "events": partial(read_input_stream, RATING_EVENTS, "events"),
        "requests": partial(read_input_stream, CHANGE_REQUESTS, "requests"),
        "payloads": partial(read_input_stream, RATING_PAYLOADS, "payloads"),
        "log": read_log_stream,
        "similarity": build_similarity,
    }
