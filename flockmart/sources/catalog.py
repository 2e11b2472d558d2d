"""Source for tables registered in the Spark catalog."""

from pyspark.sql import DataFrame

from flockmart.errors import MissingTableError
from flockmart.functions.columns import quoted
from flockmart.sources.base import Source


class CatalogSource(Source):
    """Reads the session's tables and views; a namespace is a catalog database."""

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._full_name(table))

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise MissingTableError(
                f"the catalog has no table {self._full_name(table)}"
            )
        return self.spark.table(self._full_name(table))

    def _full_name(self, table: str) -> str:
        return ".".join(quoted(part) for part in (self.namespace, table) if part)
