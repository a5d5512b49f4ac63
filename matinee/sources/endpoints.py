"""External sources and sinks, each defined by a Spark data source format and its options."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.store import Store
from matinee.tables import Table

# Defaults that let text formats round-trip rows losslessly. An endpoint's own options take precedence.
_LOSSLESS_OPTIONS = {
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true",
    },
}


@dataclass(frozen=True)
class Endpoint:
    """A Spark data source, such as ``Endpoint("json", {"path": "/feeds/log"})``."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, store: Store, table: Table) -> "Endpoint":
        """Create an endpoint for the table's unversioned directory in a store."""
        return cls(table.format, {"path": store.plain_path(table)})

    def settings(self, table: Table) -> dict[str, str]:
        """Return the read/write options for a table, replacing ``{table}`` placeholders with its name."""
        resolved_options = {
            key: value.replace("{table}", table.name)
            for key, value in self.options.items()
        }
        return _LOSSLESS_OPTIONS.get(self.format, {}) | resolved_options

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Batch-read the endpoint's current contents using the table's declared schema."""
        reader = (
            spark.read.format(self.format)
            .schema(table.schema)
            .options(**self.settings(table))
        )
        return reader.load(recursiveFileLookup=True)
