"""Format and parse the log lines that send ratings from the web service to the live recommender.

All functions are row-wise and support both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.parsing import parse_decimal, parse_integer, parse_once
from matinee.functions.scores import format_shortest_decimal
from matinee.functions.text import trim_text

# A rating line ends with this marker, followed by uid|mid|score|ts.
LOG_PREFIX = "MOVIE_RATING_PREFIX:"

_FIELD_PARSERS = {
    "uid": parse_integer,
    "mid": parse_integer,
    "score": parse_decimal,
    "ts": parse_integer,
}


def format_rating_log(events: DataFrame) -> DataFrame:
    """Format each rating event as a log line, returning ``(seq, line)``."""
    payload = F.concat_ws(
        "|", "uid", "mid", format_shortest_decimal(F.col("score")), "ts"
    )
    return format_payload_lines(events.withColumn("payload", payload))


def format_payload_lines(payloads: DataFrame) -> DataFrame:
    """Prefix raw payloads so that any log consumer can read them, returning ``(seq, line)``."""
    return payloads.select("seq", F.concat(F.lit(LOG_PREFIX), "payload").alias("line"))


def rating_payloads(log_lines: DataFrame) -> DataFrame:
    """Filter to rating lines and add ``payload``: the trimmed text after the marker, up to any second marker."""
    payload = trim_text(F.split("line", LOG_PREFIX, 3)[1])
    return log_lines.filter(F.col("line").contains(LOG_PREFIX)).withColumn(
        "payload", payload
    )


def parse_rating_log(log_lines: DataFrame) -> DataFrame:
    """Parse rating lines into ``uid, mid, score, ts`` and a ``valid`` flag. All four are null if any fails to parse."""
    typed = (
        rating_payloads(log_lines)
        .withColumn("fields", F.split("payload", r"\|"))
        .select(
            "seq",
            "line",
            *(
                parse(F.get("fields", index)).alias(name)
                for index, (name, parse) in enumerate(_FIELD_PARSERS.items())
            ),
        )
    )
    is_valid = F.least(*(F.col(name).isNotNull() for name in _FIELD_PARSERS))
    validation_columns = {"valid": is_valid, "line": F.when(~is_valid, F.col("line"))}
    return parse_once(
        typed.withColumns(
            validation_columns
            | {name: F.when(is_valid, F.col(name)) for name in _FIELD_PARSERS}
        )
    )


def valid_events(parsed: DataFrame) -> DataFrame:
    """Return the rating events from the lines that parsed successfully."""
    return parsed.filter("valid").select("seq", *_FIELD_PARSERS)


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return ``(seq, line)`` for the lines that failed to parse."""
    return parsed.filter(~F.col("valid")).select("seq", "line")
