"""Tables registered in the Spark session catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnflow.sources.table import Table


class CatalogTable(Table):
    """A catalog table such as `payments.snapshot`. Write atomicity depends on the table format."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        table_format: str | None = None,
    ) -> None:
        super().__init__(spark, name, schema)
        self.table_format = table_format

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self._declared(self.spark.table(self.name))

    def replace(self, df: DataFrame) -> None:
        self._declared(df).write.saveAsTable(
            self.name, self.table_format, mode="overwrite"
        )

    def append(self, df: DataFrame) -> None:
        self._insert(df, overwrite=False)

    def refill(self, df: DataFrame) -> None:
        self._insert(df, overwrite=True)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        if not self.exists():
            self.replace(df)
            return
        aligned_df = self._declared(df).select(self.spark.table(self.name).columns)
        aligned_df.write.insertInto(self.name, overwrite)
