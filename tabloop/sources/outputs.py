"""Job output storage: versioned tables with atomic commits, and the workspace that holds them."""

import time
import uuid
from collections.abc import Callable, Container, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabloop.functions.columns import quoted
from tabloop.operators.frames import collect_bounded
from tabloop.operators.joins import LookupTable
from tabloop.session import get_shared_dir
from tabloop.sources.files import JsonCommitLog, Location

WRITE_ID_COLUMN = "write_id"
MAX_PARTS = 32
_FILE_COLUMN = "_file"

# Unpinned parts written by this run. These are the only table data that the library ever deletes.
_own_parts: set[str] = set()
# Per table, the parts and files that this run has superseded but not yet deleted, with the time they were superseded.
_superseded_at: dict[str, dict[str, float]] = {}


class VersionedTable:
    """A table with atomic commits, so a failed or retried job cannot corrupt it.

    Spark's overwrite mode deletes before it writes. Here every write goes to a new directory, a *part*, and is
    then committed by a log entry listing the table's parts and the files dropped from them. Data written by this
    run is deleted once it has been superseded for ``grace_seconds``, which gives readers time to finish.
    Superseded data from earlier runs is not deleted, only excluded from reads and listed by ``expired``.
    """

    def __init__(self, folder: Location, file_format: str = "parquet"):
        self.folder = folder
        self.file_format = file_format
        self.journal = JsonCommitLog(folder / "_journal")
        self.grace_seconds = 0.0

    def exists(self) -> bool:
        return self.journal.latest() > 0

    def _entry(self, revision: int | None = None) -> dict:
        revision = revision or self.journal.latest()
        entry = self.journal.read(revision) if revision else {"parts": [], "notes": {}}
        return {"levels": [0] * len(entry["parts"]), "dropped": []} | entry

    def parts(self) -> list[str]:
        """Return the part directories of the current revision."""
        return self._entry()["parts"]

    def notes(self, revision: int | None = None) -> dict:
        """Return the commit metadata of the given revision, by default the latest."""
        return self._entry(revision)["notes"]

    def pin(self, revision: int | None = None) -> int:
        """Protect a revision, by default the current one, from deletion once superseded, and return its number."""
        revision = revision or self.journal.latest()
        _own_parts.difference_update(
            (self.folder / part).path for part in self._entry(revision)["parts"]
        )
        return revision

    def expired(self) -> list[str]:
        """List superseded parts and files still in storage: within the grace period, pinned, or left by earlier runs."""
        entry = self._entry()
        parts = (
            name
            for name in self.folder.children()
            if name.startswith(WRITE_ID_COLUMN) and name not in entry["parts"]
        )
        locations = (
            self.folder / name for name in (*parts, *map(unquote, entry["dropped"]))
        )
        return [location.path for location in locations if location.exists()]

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes
    ) -> int:
        """Overwrite the table and return the new revision. ``rows`` may be derived from the current content."""
        return self._commit(rows, partition_by, notes, n_kept=0)

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads the new revision."""
        return self.read(self.replace(rows, partition_by))

    def append(self, rows: DataFrame, partition_by: Sequence[str] = (), **notes) -> int:
        return self._commit(rows, partition_by, notes)

    def swap(
        self,
        stale_keys: LookupTable,
        new_rows: DataFrame,
        partition_by: Sequence[str] = (),
        within: Container[str] | None = None,
        layout_fn: Callable[[DataFrame], DataFrame] | None = None,
        **notes,
    ) -> None:
        """Delete the rows matching ``stale_keys`` and insert ``new_rows``, rewriting only the affected files.

        ``within`` limits the scan to the given partitions, as in ``read``. The last column of ``stale_keys`` is used
        for file pruning. ``layout_fn`` controls the physical layout of the rows that are written.
        """
        keys, files = stale_keys.frame.columns, []
        if self.exists():
            existing_df = self._scan(within=within)
            affected_files_df = (
                stale_keys.matching(existing_df, keys, prune_by=keys[-1])
                .select(_FILE_COLUMN)
                .distinct()
            )
            files = [
                name
                for [name] in collect_bounded(affected_files_df, "files to rewrite")
            ]
        if files:
            retained_df = stale_keys.join(
                existing_df.where(F.col(_FILE_COLUMN).isin(files)), keys, "left_anti"
            )
            new_rows = retained_df.drop(_FILE_COLUMN).unionByName(
                new_rows, allowMissingColumns=True
            )
        self._commit(
            layout_fn(new_rows) if layout_fn else new_rows,
            partition_by,
            notes,
            dropped=files,
        )
        self.fold(
            layout_fn or (lambda df: df.hint("rebalance", *partition_by)), partition_by
        )

    def fold(
        self,
        merge: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        max_parts: int = MAX_PARTS,
    ) -> None:
        """Compact every ``max_parts`` parts of a level into one part of the next, so a row is rewritten once per level."""
        while (
            count := (levels := self._entry()["levels"]).count(levels[-1])
        ) >= max_parts:
            rows = merge(self._scan(newest=count).drop(_FILE_COLUMN))
            self._commit(
                rows,
                partition_by,
                self.notes(),
                n_kept=len(levels) - count,
                level=levels[-1] + 1,
            )

    def _commit(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        notes: dict,
        n_kept: int | None = None,
        dropped: Sequence[str] = (),
        level: int = 0,
    ) -> int:
        previous = self._entry()
        part = (
            f"{WRITE_ID_COLUMN}={self.journal.latest() + 1:08d}-{uuid.uuid4().hex[:12]}"
        )
        rows.write.format(self.file_format).partitionBy(*partition_by).save(
            (self.folder / part).path
        )
        _own_parts.add((self.folder / part).path)
        retained_parts = previous["parts"][:n_kept]
        revision = self.journal.add(
            {
                "parts": [*retained_parts, part],
                "levels": [*previous["levels"][:n_kept], level],
                "dropped": [
                    name
                    for name in (*previous["dropped"], *dropped)
                    if name.partition("/")[0] in retained_parts
                ],
                "schema": rows.schema.jsonValue(),
                "notes": notes,
            }
        )
        superseded = dict.fromkeys(
            [*previous["parts"][len(retained_parts) :], *dropped], time.monotonic()
        )
        _superseded_at.setdefault(self.folder.path, {}).update(superseded)
        self.purge(self.grace_seconds)
        return revision

    def purge(self, older_than: float = 0.0) -> None:
        """Delete unpinned data that this run wrote and superseded at least ``older_than`` seconds ago. Runs on every write."""
        pending = _superseded_at.get(self.folder.path, {})
        for name in [
            name
            for name, since in pending.items()
            if time.monotonic() - since >= older_than
        ]:
            if (self.folder / name.partition("/")[0]).path in _own_parts:
                (self.folder / unquote(name)).remove()
            del pending[name]

    def _scan(
        self,
        revision: int | None = None,
        newest: int = 0,
        within: Container[str] | None = None,
    ) -> DataFrame:
        """Read all parts, or only the ``newest`` few, adding each row's table-relative file path as ``_FILE_COLUMN``."""
        entry = self.journal.read(revision)
        schema = StructType.fromJson(entry["schema"])
        reader = self.folder.spark.read.format(self.file_format).schema(schema)
        folders = [self.folder / part for part in entry["parts"][-newest:]]
        if within is not None:
            folders = [
                part / name
                for part in folders
                for name in part.children()
                if name in within
            ]
        rows = reader.load(
            [folder.path for folder in folders], basePath=self.folder.path
        )
        file_expr = f"concat('{WRITE_ID_COLUMN}=', substring_index(_metadata.file_path, '/{WRITE_ID_COLUMN}=', -1)) as {_FILE_COLUMN}"
        rows = rows.selectExpr(*map(quoted, schema.names), file_expr)
        return (
            rows.where(~F.col(_FILE_COLUMN).isin(entry["dropped"]))
            if entry.get("dropped")
            else rows
        )

    def read(
        self, revision: int | None = None, within: Container[str] | None = None
    ) -> DataFrame:
        """Read the current revision, which is valid until the next write, or a pinned revision.

        ``within`` names partition directories, such as 'day=3'. Unlike a filter, it avoids listing other partitions' files.
        """
        return self._scan(revision, within=within).drop(_FILE_COLUMN)


class Workspace:
    """The working directory for prepared data, models, captured requests and reports.

    Jobs that share a ``work_dir`` can use each other's outputs. Without one, a job gets a new
    directory under the session's shared directory.
    """

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        self.spark = spark
        self.folder = Location(
            spark, work_dir or f"{get_shared_dir(spark)}/work-{uuid.uuid4().hex}"
        )

    def table(self, name: str, file_format: str = "parquet") -> VersionedTable:
        return VersionedTable(self.folder / name, file_format)
