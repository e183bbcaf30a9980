"""Read attempts from the call centre's database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from reachline.errors import ConfigurationError

# Without these, the MySQL connector buffers the entire result set in memory and fails on the date 0000-00-00.
_MYSQL_OPTIONS = {"useCursorFetch": "true", "zeroDateTimeBehavior": "CONVERT_TO_NULL"}


@dataclass(frozen=True)
class DatabaseView:
    """A table or view of attempts accessed over JDBC. The JDBC driver JAR must be on Spark's classpath.

    Attributes:
        n_connections: Maximum number of time-range partitions to read in parallel.
        options: Additional options for Spark's JDBC source.
    """

    url: str
    view: str
    user: str
    password: str | None = field(repr=False)
    time_column: str = "Fecha_de_gestion"
    n_connections: int = 16
    fetch_rows: int = 200_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.password:
            raise ConfigurationError(
                f"no password was given for the database of {self.view}"
            )

    def time_ranges(self, first_day: date, last_day: date) -> list[str]:
        """Return JDBC partition predicates that split the date range evenly.

        Every row matches exactly one predicate, including rows with null or out-of-range timestamps.
        """
        n_days = (last_day - first_day).days + 1
        offsets = sorted(
            {n_days * i // self.n_connections for i in range(1, self.n_connections)}
        )
        if not offsets:
            return ["1 = 1"]
        time_column = self.time_column
        bounds = [
            f"'{first_day + timedelta(days=offset)} 00:00:00'" for offset in offsets
        ]
        return [
            f"{time_column} < {bounds[0]} OR {time_column} IS NULL",
            *(
                f"{time_column} >= {start} AND {time_column} < {end}"
                for start, end in pairwise(bounds)
            ),
            f"{time_column} >= {bounds[-1]}",
        ]

    def read(self, spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
        """Read the entire view, using the dates only for partitioning. Spark pushes later filters down to the database."""
        properties = {
            "user": self.user,
            "password": self.password,
            "fetchsize": str(self.fetch_rows),
            "preferTimestampNTZ": "true",
            **(_MYSQL_OPTIONS if self.url.startswith("jdbc:mysql:") else {}),
            **self.options,
        }
        predicates = self.time_ranges(first_day, last_day)
        return spark.read.jdbc(
            self.url, self.view, predicates=predicates, properties=properties
        )
