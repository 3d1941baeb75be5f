"""Write valid and quarantined rows in a single pass, as two partitions of one Parquet table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

OUTCOME = "outcome"
LOADED = "loaded"
QUARANTINED = "quarantined"


class LoadResult(NamedTuple):
    statements: DataFrame
    quarantine: DataFrame


class RoutingColumns(NamedTuple):
    """The output columns for valid rows and for quarantined rows."""

    statements: tuple[str, ...]
    quarantine: tuple[str, ...]

    def route(self, df: DataFrame, is_valid: Column) -> DataFrame:
        """Add the ``outcome`` column and null out columns that do not apply to a row's outcome."""
        columns = []
        for name in dict.fromkeys(self.statements + self.quarantine):
            if name in self.statements and name in self.quarantine:
                columns.append(col(name))
            else:
                keep_condition = is_valid if name in self.statements else ~is_valid
                columns.append(when(keep_condition, col(name)).alias(name))
        return df.select(
            *columns, when(is_valid, LOADED).otherwise(QUARANTINED).alias(OUTCOME)
        )

    def write(
        self, df: DataFrame, is_valid: Column, target: str, mode: str = "errorifexists"
    ) -> LoadResult:
        routed = self.route(df, is_valid)
        routed.write.mode(mode).partitionBy(OUTCOME).parquet(target)
        return self.split(df.sparkSession.read.schema(routed.schema).parquet(target))

    def split(self, df: DataFrame) -> LoadResult:
        outcome = col(OUTCOME)
        return LoadResult(
            df.filter(outcome == LOADED).select(*self.statements),
            df.filter(outcome == QUARANTINED).select(*self.quarantine),
        )
