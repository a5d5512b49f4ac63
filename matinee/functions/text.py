"""Column expressions for splitting, trimming and hashing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim_text(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters (up to U+0020)."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def pieces(text: Column | str, separator: str) -> Column:
    """Split on the ``separator`` regex and return the non-empty tokens, in order and untrimmed."""
    return F.array_remove(F.split(text, separator), "")


def extract_search_terms(text: Column | str) -> Column:
    """Tokenise into lowercase runs of Unicode letters and numbers, without stemming or stop word removal."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def extract_label_terms(text: Column | str) -> Column:
    """Lowercase genres or tags and split them on pipes and ASCII whitespace; ``Sci-Fi`` remains one term."""
    return pieces(F.lower(text), r"[|\s]")


def hash_username(username: Column | str) -> Column:
    """Hash a username to a new account's signed 32-bit user id: ``h = 31h + unit`` over its UTF-16 code units."""
    code_units = F.regexp_extract_all(
        F.hex(F.encode(F.make_valid_utf8(username), "UTF-16BE")), F.lit(".{4}"), 0
    )
    return F.aggregate(
        code_units,
        F.lit(0).cast("bigint"),
        lambda acc, code_unit: (acc * 31 + F.conv(code_unit, 16, 10).cast("bigint"))
        % 2**32,
        lambda acc: (acc + 2**31) % 2**32 - 2**31,
    )
