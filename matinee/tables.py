"""Definitions of all tables the jobs read or write. IDs are 64-bit and ``ts`` is always in epoch seconds."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        name: The table's name within a store.
        schema: The schema as a DDL string. Reads never use schema inference.
        key: The merge key columns for upserts. Keys need not be unique.
        lookup_by: The columns used for lookups. Files are clustered by the first.
        format: The Spark data source format.
        options: Write options for the data source.
        twin: A replica with a different physical layout. If it exists, it receives every change to this table.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    lookup_by: tuple[str, ...] = ()
    format: str = "parquet"
    options: tuple[tuple[str, str], ...] = ()
    twin: "Table | None" = None

    def with_columns(self, columns: str) -> "Table":
        """Return a definition of the same stored table with extra columns that its other readers do not see."""
        return replace(self, schema=f"{self.schema}, {columns}")


MOVIE_FIELDS = (
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
)

_MOVIE_SCHEMA = "mid bigint, " + ", ".join(f"{field} string" for field in MOVIE_FIELDS)
_RATING_SCHEMA = "uid bigint, mid bigint, score double, ts bigint"
RECS_FIELD = "recs array<struct<mid: bigint, score: double>>"
_SORTED_LIST_SCHEMA = f"start int, {RECS_FIELD}"
# Spark reads up to a whole row group at a time, so use small row groups for rows that may hold very large arrays.
_WIDE_ROW_OPTIONS = (
    ("parquet.block.row.count.limit", "128"),
    ("parquet.bloom.filter.expected.ndv#mid", "128"),
)
# Zstandard compresses near-identical adjacent lists to about the size of one. Bit-packed IDs would hide the repetition.
_REPETITIVE_ROW_OPTIONS = (
    ("compression", "zstd"),
    ("parquet.enable.dictionary#recs.list.element.mid", "false"),
)
# Rounded cosine similarities have low enough cardinality for dictionary encoding, given a dictionary page this large.
_COSINE_LIST_OPTIONS = (
    ("compression", "zstd"),
    ("parquet.dictionary.page.size", str(4 * 2**20)),
)
_UID = ("uid",)
_MID = ("mid",)
_PAIR = ("uid", "mid")
_USERNAME = ("username",)

# Core site tables. A tag's ``seq`` comes from the request that posted it, and is null for bulk-loaded tags.
MOVIES = Table("movies", _MOVIE_SCHEMA, key=_MID, lookup_by=_MID)
USERS = Table(
    "app_users",
    "username string, uid bigint, first boolean, pref_genres array<string>, ts bigint",
    key=_USERNAME,
    lookup_by=("username", "uid"),
)
RATINGS_BY_MOVIE = Table("ratings_by_movie", _RATING_SCHEMA, key=_PAIR, lookup_by=_MID)
RATINGS = Table(
    "ratings", _RATING_SCHEMA, key=_PAIR, lookup_by=_PAIR, twin=RATINGS_BY_MOVIE
)
TAGS = Table(
    "movie_tags",
    "uid bigint, mid bigint, tag string, ts bigint, seq bigint",
    key=("uid", "mid", "tag"),
    lookup_by=("mid", "uid"),
)

# Feeds. ``seq`` is unique within a feed and increases in arrival order.
RATING_EVENTS = Table("rating_events", f"seq bigint, {_RATING_SCHEMA}")
SERVICE_LOG = Table("service_log", "seq bigint, line string")
INTAKE_LOG = Table("intake_log", SERVICE_LOG.schema)
LOGGED_EVENTS = Table("logged_events", RATING_EVENTS.schema)
RATING_LOG = Table("rating_log", "line string", format="text")
RATING_PAYLOADS = Table("rating_payloads", "seq bigint, payload string")
CHANGE_REQUESTS = Table(
    "change_requests",
    "seq bigint, action string, username string, uid bigint, mid bigint, "
    "tag string, genres string, ts bigint",
)
PAGE_REQUESTS = Table(
    "page_requests",
    "request_id bigint, route string, username string, mid bigint, query string, num int, ts bigint",
)
IMPORT_LINES = Table("import_lines", "line_id bigint, file_name string, line string")

# Quarantine tables for rejected input.
REJECTED_LINES = Table(
    "rejected_lines",
    "line_id bigint, file_name string, reason string, field_no int, line string",
    key=("file_name",),
)
REJECTED_LOG_LINES = Table("rejected_log_lines", "seq bigint, line string")
EMPTY_PAYLOADS = Table("empty_payloads", "seq bigint, line string")
REFUSED_TAGS = Table(
    "refused_tags", f"{CHANGE_REQUESTS.schema}, reason string", key=("seq",)
)
REFUSED_ACCOUNTS = Table("refused_accounts", REFUSED_TAGS.schema, key=("seq",))

# Account requests that have already been processed, tracked for idempotency across jobs.
DECIDED_REQUESTS = Table(
    "decided_requests", "seq bigint", key=("seq",), lookup_by=("seq",)
)

# Statistics.
RATING_COUNTS = Table(
    "rating_counts", "mid bigint, n_ratings bigint", key=_MID, lookup_by=_MID
)
MONTHLY_COUNTS = Table(
    "monthly_counts",
    "yearmonth int, mid bigint, n_ratings bigint",
    key=("yearmonth",),
    lookup_by=("yearmonth",),
)
AVERAGE_SCORES = Table(
    "average_scores", "mid bigint, avg_score double", key=_MID, lookup_by=_MID
)
GENRE_TOP_LISTS = Table("genre_top_lists", f"genre string, {_SORTED_LIST_SCHEMA}")

# Models and their recommendation lists. ``movie_neighbours`` holds unsorted lists from an external system.
USER_FACTORS = Table(
    "user_factors", "uid bigint, features array<float>", lookup_by=_UID
)
MOVIE_FACTORS = Table(
    "movie_factors", "mid bigint, features array<float>", lookup_by=_MID
)
TUNING_RESULTS = Table(
    "tuning_results",
    "factors int, reg double, n_test bigint, rmse double, baseline_rmse double, best boolean",
)
MOVIE_NEIGHBOURS = Table("movie_neighbours", f"mid bigint, {RECS_FIELD}")
NEIGHBOUR_DOCUMENTS = Table(
    "neighbour_documents",
    MOVIE_NEIGHBOURS.schema,
    format="json",
    options=(("ignoreNullFields", "false"),),
)
USER_LISTS = Table("user_lists", f"uid bigint, {_SORTED_LIST_SCHEMA}", lookup_by=_UID)
SIMILAR_LISTS = Table(
    "similar_lists",
    f"mid bigint, {_SORTED_LIST_SCHEMA}",
    lookup_by=_MID,
    options=_WIDE_ROW_OPTIONS + _COSINE_LIST_OPTIONS,
)
CLOSEST_LISTS = Table(
    "closest_lists", SIMILAR_LISTS.schema, lookup_by=_MID, options=_WIDE_ROW_OPTIONS
)
CONTENT_LISTS = Table(
    "content_lists",
    f"mid bigint, {_SORTED_LIST_SCHEMA}",
    lookup_by=_MID,
    options=_WIDE_ROW_OPTIONS + _REPETITIVE_ROW_OPTIONS,
)

# Search.
SEARCH_DOCUMENTS = Table(
    "search_documents", f"{_MOVIE_SCHEMA}, tags string", key=_MID, lookup_by=_MID
)
POSTINGS = Table(
    "postings",
    "field string, term string, mid bigint, tf bigint, field_len bigint",
    key=("field", "mid"),
    lookup_by=("term", "mid"),
)
TERM_STATS = Table(
    "term_stats",
    "field string, term string, df bigint",
    key=("field", "term"),
    lookup_by=("term",),
)
FIELD_STATS = Table(
    "field_stats", "field string, n_movies bigint, n_terms bigint, avg_len double"
)

# Pages.
HOME_FEED = Table(
    "home_feed",
    "username string, guess_mids array<bigint>, wish_mids array<bigint>, hot_mids array<bigint>, "
    "most_rated_mids array<bigint>, new_mids array<bigint>",
    lookup_by=_USERNAME,
)
HOME_PAGES = Table(
    "home_pages",
    "username string, shelf string, rank int, mid bigint, name string, genres string, avg_score double",
    lookup_by=_USERNAME,
)
PERSONAL_SHELVES = Table(
    "personal_shelves",
    "username string, shelf string, mid bigint, rank int, source string, score double, "
    "name string, genres string, avg_score double",
    lookup_by=_USERNAME,
)
DETAIL_PAGES = Table(
    "detail_pages",
    "mid bigint, name string, avg_score double, tags array<string>, similar_mids array<bigint>",
    lookup_by=_MID,
)

# State and output tables of the streaming jobs.
HISTORY = Table("history", f"{RATING_EVENTS.schema}, pos int", key=_UID, lookup_by=_UID)
SEEN_MOVIES = Table("seen_movies", "uid bigint, mid bigint", key=_PAIR, lookup_by=_UID)
LIVE_RATINGS = Table(
    "live_ratings",
    f"{RATING_EVENTS.schema}, first_ts bigint, n_events bigint, inserted boolean",
    key=_PAIR,
    lookup_by=_UID,
)
LIVE_LISTS = Table(
    "live_lists",
    f"uid bigint, trigger_mid bigint, trigger_seq bigint, model string, {_SORTED_LIST_SCHEMA}",
    key=_UID,
    lookup_by=_UID,
)
LIVE_CANDIDATES = Table("live_candidates", "uid bigint, mid bigint", key=_UID)
SCORE_COUNTS = Table(
    "score_counts", "mid bigint, score double, n bigint", key=_MID, lookup_by=_MID
)
FIRST_MONTHS = Table(
    "first_months", "uid bigint, mid bigint, yearmonth int", key=_PAIR, lookup_by=_UID
)
LIVE_MONTHLY_COUNTS = Table(
    "live_monthly_counts",
    MONTHLY_COUNTS.schema,
    key=("yearmonth", "mid"),
    lookup_by=("yearmonth",),
)
HOT_LISTS = Table("hot_lists", f"{MONTHLY_COUNTS.schema}, rank int", key=("yearmonth",))
RATING_JOURNAL = Table(
    "rating_journal",
    f"{RATING_EVENTS.schema}, removal boolean",
    key=_PAIR,
    lookup_by=_PAIR,
)
REMOVED_MOVIES = Table("removed_movies", "mid bigint")

ALL_TABLES = tuple(
    value for value in dict(globals()).values() if isinstance(value, Table)
)
