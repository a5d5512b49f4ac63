"""Physical file layout for tables, tuned so that key lookups skip as much data as possible."""

from pyspark.sql import DataFrame

from matinee.tables import Table

# Keep Parquet pages small, since a lookup reads at least one page per column for every key.
_PAGE_ROWS = 1000


def apply_layout(table: Table, df: DataFrame, whole: bool) -> DataFrame:
    """Repartition by the table's lookup columns and sort by them within each partition.

    Full writes of incrementally updated (keyed) tables are range-partitioned, so a key lands in one file regardless
    of the file count. Sampling range boundaries takes an extra pass, so all other writes are hash-clustered. Both
    strategies split skewed keys.
    """
    lookup_cols = [column for column in table.lookup_by if column in df.columns]
    if not lookup_cols:
        return df
    if whole and table.key:
        id_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "bigint" and name not in lookup_cols
        ]
        return df.repartitionByRange(*lookup_cols, *id_cols).sortWithinPartitions(
            *lookup_cols
        )
    return df.hint("rebalance", lookup_cols[0]).sortWithinPartitions(*lookup_cols)


def write_options(table: Table) -> dict[str, str]:
    """Return writer options: Bloom filters on lookup columns, small pages for keyed tables, and table overrides."""
    options = {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in table.lookup_by
    }
    if table.key:
        options["parquet.page.row.count.limit"] = str(_PAGE_ROWS)
    return (
        options
        | {"parquet.bloom.filter.adaptive.enabled": "true"}
        | dict(table.options)
    )
