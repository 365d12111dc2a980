"""Load a marketplace's tables from a snapshot, Parquet files or CSV files."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import schema
from tillmark.sources.csv import read_typed_csv
from tillmark.sources.files import FileSystem
from tillmark.sources.parquet import read_typed_parquet
from tillmark.sources.snapshots import Snapshot


class Shop:
    """A catalog of marketplace tables, each loaded lazily by name.

    ``published`` lists the tables in a snapshot. A warehouse snapshot also stores purchases and scores, so
    downstream reports need not recompute them. Its keys are validated, so ``has_copies`` (may contain
    duplicates) is false. ``path`` returns the source file or directory of a file-based input table.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        published: Iterable[str] = (),
        has_copies: bool = True,
        path: Callable[[str], str | None] = lambda name: None,
    ):
        self.spark = spark
        self.table = cache(load_table)
        self.published = frozenset(published)
        self.has_copies = has_copies
        self.path = path

    @classmethod
    def of(cls, snapshot: Snapshot) -> "Shop":
        """Create a shop backed by a published snapshot."""
        return cls(
            snapshot.spark,
            snapshot.read,
            snapshot.tables,
            not snapshot.progress.get("keys_checked"),
        )

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load the named tables. A missing table raises an error that includes its path."""
        return {name: self.table(name) for name in names}

    @property
    def customers(self) -> DataFrame:
        return self.table(schema.CUSTOMERS.name)

    @property
    def sellers(self) -> DataFrame:
        return self.table(schema.SELLERS.name)

    @property
    def products(self) -> DataFrame:
        return self.table(schema.PRODUCTS.name)

    @property
    def orders(self) -> DataFrame:
        return self.table(schema.ORDERS.name)

    @property
    def items(self) -> DataFrame:
        return self.table(schema.ITEMS.name)

    @property
    def payments(self) -> DataFrame:
        return self.table(schema.PAYMENTS.name)

    @property
    def reviews(self) -> DataFrame:
        return self.table(schema.REVIEWS.name)

    @property
    def translation(self) -> DataFrame:
        return self.table(schema.TRANSLATION.name)


def open_shop(
    spark: SparkSession, data_dir: str, file_names: Mapping[str, str] | None = None
) -> Shop:
    """Open a published snapshot, or a directory with a ``<table>.parquet`` or ``<table>.csv`` for each table.

    ``file_names`` overrides the default file name per table. A snapshot is resolved once, so all
    tables come from the same version however long the job runs.
    """
    snapshot = Snapshot.current(spark, data_dir)
    if snapshot.version:
        return Shop.of(snapshot)
    fs, file_names = FileSystem(spark, data_dir), file_names or {}

    def resolve_path(name: str) -> str:
        candidates = (
            [file_names[name]]
            if name in file_names
            else [f"{name}.parquet", f"{name}.csv"]
        )
        paths = [f"{data_dir}/{candidate}" for candidate in candidates]
        path = next(filter(fs.exists, paths), None)
        if path is None:
            raise FileNotFoundError(
                f"table {name} is missing: found no {' or '.join(paths)}"
            )
        return path

    return Shop(
        spark,
        lambda name: read_table(spark, resolve_path(name), schema.INPUT_TABLES[name]),
        path=resolve_path,
    )


def is_csv(path: str | None) -> bool:
    """Return whether an input path is CSV. Any path not ending in ``.parquet`` is treated as CSV."""
    return path is not None and not path.endswith(".parquet")


def read_table(
    spark: SparkSession,
    path: str,
    spec: schema.TableSpec,
    part_paths: Sequence[str] = (),
) -> DataFrame:
    """Read the table at ``path``, or only ``part_paths`` if given, using its declared schema."""
    if is_csv(path):
        return with_line_numbers(read_typed_csv(spark, part_paths or path, spec))
    return read_typed_parquet(spark, part_paths or [path], spec)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Fill null ``line_no`` values with increasing IDs, as manually maintained files may omit them."""
    if "line_no" not in df.columns:
        return df
    return df.withColumn(
        "line_no", F.expr("coalesce(line_no, monotonically_increasing_id() + 1)")
    )
