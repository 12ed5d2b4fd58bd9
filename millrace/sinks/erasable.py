"""Tables that support permanently erasing values from their data files."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.folder import Folder
from millrace.operators.lookup import prefilter_by_keys
from millrace.session import empty_dataframe
from millrace.sinks.table import BatchDirectories, Table

REPLACED_FILE = "_replaced.json"


class ErasableTable(Table):
    """A copy-on-write table: each batch atomically adds rows and replaces only the files containing changed rows.

    Replaced files are deleted immediately if this run wrote them. The library never deletes files from earlier
    runs: they are hidden from readers and listed by ``leftovers`` for an operator to delete.
    """

    kind = "erasable table"

    def __init__(self, folder: Folder, comment: str = ""):
        super().__init__(folder, comment)
        self._parts = BatchDirectories(folder / "rows")
        self._own_files: set[str] = set()

    def revise(
        self,
        batch_id: int,
        keys_df: DataFrame,
        rewrite: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the files containing any key in the single-column ``keys_df``, using null-safe matching.

        ``rewrite`` receives all rows from those files and returns their replacements, including any new rows.
        Replaying a committed batch is a no-op.
        """
        if batch_id in self._parts:
            return
        files = self._files(replaced=False)
        matched_names = self._names_holding(files.values(), keys_df) if files else []
        with self._parts.staging(
            rewrite(self._scan(files[name] for name in matched_names)), batch_id
        ) as staging_dir:
            self._own_files.update(staging_dir.names())
            staging_dir.write_json(REPLACED_FILE, matched_names)
        for name in self._own_files.intersection(matched_names):
            files[name].discard()

    def read(self) -> DataFrame:
        """Return the table's current contents. The DataFrame is only valid until the next batch."""
        return self._scan(self._files(replaced=False).values())

    def leftovers(self) -> list[str]:
        """Return the paths of replaced files that have not been deleted yet."""
        return [file.qualified_path for file in self._files(replaced=True).values()]

    def _files(self, replaced: bool) -> dict[str, Folder]:
        """Return either the replaced or the active files, keyed by file name (which Spark makes unique)."""
        batch_dirs = [self._parts[batch_id] for batch_id in self._parts.numbers()]
        replaced_names = {
            name
            for batch_dir in batch_dirs
            for name in batch_dir.read_json(REPLACED_FILE)
        }
        files = (
            batch_dir / name
            for batch_dir in batch_dirs
            for name in batch_dir.names()
            if name != REPLACED_FILE
        )
        return {
            file.name: file
            for file in files
            if (file.name in replaced_names) == replaced
        }

    def _names_holding(self, files: Iterable[Folder], keys_df: DataFrame) -> list[str]:
        (key,) = keys_df.columns
        df = prefilter_by_keys(
            self._scan(files).select(key, "_metadata.file_name"), keys_df
        )
        matched_df = df.join(
            keys_df.distinct().toDF("_key"),
            col(key).eqNullSafe(col("_key")),
            "left_semi",
        )
        return sorted(
            name for (name,) in matched_df.select("file_name").distinct().collect()
        )

    def _scan(self, files: Iterable[Folder]) -> DataFrame:
        paths = [file.path for file in files]
        return (
            self.spark.read.schema(self.schema()).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema())
        )
