"""Input table readers. Each table is a file or directory named ``<name>.parquet``, or ``<name>.csv`` with a header."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.domain import SERVED_PHASE, SMOKE_TEST_ID, TRAIN_TABLES
from tabloop.functions.columns import quoted
from tabloop.operators.frames import (
    align_columns,
    collect_bounded,
    require_columns,
    union_with_tag,
)
from tabloop.operators.joins import LookupTable
from tabloop.operators.ordering import with_running_totals
from tabloop.problems import Problem
from tabloop.session import apply_tuning_conf
from tabloop.sources.capture_store import RAW_STORE, CaptureStore, get_capture_location
from tabloop.sources.files import Location
from tabloop.sources.outputs import VersionedTable

CONFIG_COLUMNS = ("problem", "phase_id", "prob_id", "train_table", "features_config")
REPARTITION_BYTES_PER_CORE = 16 * 1024 * 1024


def read_paired_files(
    spark: SparkSession, features_path: str, labels_path: str, key: str = "row_id"
) -> DataFrame:
    """Join features and labels by row position, which is added as the ``key`` column.

    Each side is a Parquet file or a directory of files ordered by name. File boundaries may differ between sides.
    """

    def read_with_row_index(path: str) -> DataFrame:
        df = spark.read.parquet(path)
        indexed_df = df.selectExpr(
            "*", "_metadata.file_path as _file", "_metadata.row_index as _index"
        )
        decoded_path = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
        offsets_df = with_running_totals(
            indexed_df.groupBy("_file").agg(F.count("*").alias("_rows")),
            [],
            [decoded_path],
            ["_rows"],
        )
        indexed_df = LookupTable.of(offsets_df).join(indexed_df, ["_file"])
        return indexed_df.selectExpr(
            f"_rows_before + _index as {quoted(key)}", *map(quoted, df.columns)
        )

    if (
        spark.read.parquet(features_path).count()
        != spark.read.parquet(labels_path).count()
    ):
        raise ValueError(f"{features_path} and {labels_path} differ in length")
    return read_with_row_index(features_path).join(
        read_with_row_index(labels_path), key
    )


class InputReader:
    """Reads input tables from a data directory.

    A small file is scanned by a single task. With ``spread``, intended for compute-heavy jobs,
    small tables are first repartitioned across all cores. Larger tables are never repartitioned.
    """

    def __init__(self, spark: SparkSession, data_dir: str, spread: bool = False):
        apply_tuning_conf(spark)
        self.spark = spark
        self.folder = Location(spark, data_dir)
        self.spread = spread

    def _location(self, name: str) -> Location:
        parquet_location = self.folder / f"{name}.parquet"
        csv_location = self.folder / f"{name}.csv"
        return (
            csv_location
            if not parquet_location.exists() and csv_location.exists()
            else parquet_location
        )

    def table(self, name: str) -> DataFrame:
        location = self._location(name)
        if location.path.endswith(".csv"):
            df = self.spark.read.csv(
                location.path, header=True, inferSchema=True, escape='"'
            )
        else:
            df = self.spark.read.parquet(location.path)
        n_cores = self.spark.sparkContext.defaultParallelism
        if self.spread and location.size() < n_cores * REPARTITION_BYTES_PER_CORE:
            return df.repartition(n_cores)
        return df

    def stream(self, name: str, schema: str, max_bytes: int) -> DataFrame:
        """Stream the table's existing and new files, reading about ``max_bytes`` per trigger."""
        location = self.folder / f"{name}.parquet"
        if location.is_file():
            # The streaming file source requires a directory or a glob, so pass a single file as a glob.
            location = self.folder / f"{{{name}.parquet}}"
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", max_bytes
        )
        return reader.parquet(location.path)

    def problems(self, **filters: str) -> list[Problem]:
        """Return the configured problems, optionally filtered by equality on config columns."""
        configs_df = self.table("problem_configs").select(*CONFIG_COLUMNS)
        for column, value in filters.items():
            configs_df = configs_df.where(F.col(column) == value)
        return [
            Problem.from_config(*row) for row in collect_bounded(configs_df, "problems")
        ]

    def problem(self, phase_id: str, prob_id: str) -> Problem:
        matches = self.problems(phase_id=phase_id, prob_id=prob_id)
        if len(matches) != 1:
            raise ValueError(
                f"expected one configuration of {phase_id} {prob_id}, found {len(matches)}"
            )
        return matches[0]

    def training(self, problem: Problem, table: str | None = None) -> DataFrame:
        """Read the key, features and target from the problem's training table, or another with the same schema."""
        columns = [problem.key, *problem.features.names, problem.target]
        return align_columns(self.table(table or problem.train_table), columns)

    def served_training(self, columns: Sequence[str]) -> DataFrame:
        """Union the given columns of both served problems' training tables, tagged with a ``problem`` column."""
        dfs_by_problem = {
            prob_id: self.table(name).select(*columns)
            for prob_id, name in TRAIN_TABLES.items()
        }
        return union_with_tag(dfs_by_problem, "problem")

    def stamp(self, name: str) -> str:
        """Return a hash of the table's file names, size and modification time, for change detection."""
        location = self._location(name)
        file_metadata = (
            sorted(self.table(name).inputFiles()),
            location.size(),
            location.modified(),
        )
        return hashlib.sha256(repr(file_metadata).encode()).hexdigest()

    def capture_store(self) -> CaptureStore | None:
        """Return the capture store if it is the only source of captures or was backfilled from the plain table."""
        store = CaptureStore(VersionedTable(self.folder / RAW_STORE))
        is_only_source = store.table.exists() and not self._location(RAW_STORE).exists()
        return store if is_only_source or store.has_history() else None

    def captured(self, prob_id: str | None = None) -> DataFrame:
        """Read the captured rows of the served phase, optionally filtered to one problem."""
        store = self.capture_store()
        df = store.read() if store else self.table(RAW_STORE)
        return df if prob_id is None else df.where(F.col("prob_id") == prob_id)

    def traffic(self, prob_id: str | None = None) -> DataFrame:
        """Read the captured rows, excluding the smoke test batch."""
        return self.captured(prob_id).where(F.col("batch_id") != SMOKE_TEST_ID)

    def problem_traffic(self, problem: Problem) -> DataFrame:
        """Read a problem's traffic from the served phase's captures, falling back to its own capture store.

        Raises an error if no captures exist or they are missing any of the problem's feature columns.
        """
        problem_store = CaptureStore(
            VersionedTable(get_capture_location(self.folder, problem) / RAW_STORE)
        )
        if problem.phase_id == SERVED_PHASE and (
            self.capture_store() or self._location(RAW_STORE).exists()
        ):
            df = self.traffic(problem.prob_id)
        elif problem_store.table.exists():
            df = problem_store.read().where(F.col("batch_id") != SMOKE_TEST_ID)
        else:
            raise LookupError(
                f"{self.folder.path} has no captured traffic of {problem.name}"
            )
        require_columns(df, problem.features.names)
        return df
