"""A partitioned, versioned Parquet table with one row per ``_id``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from itertools import takewhile
from threading import RLock
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType, StructType

from millpond.files import Files
from millpond.lake.folders import WriteFolders
from millpond.lake.history import History, Version, VersionUnavailable, Write
from millpond.lake.lookup import EFFECT_COUNTS, EFFECTS, MatchCounts, with_effects
from millpond.lake.publishing import CatalogName
from millpond.operators import compaction, evolution, merge, narrowing
from millpond.operators.evolution import ALL_FIELDS, DIGEST, ORIGINAL_KINDS
from millpond.operators.frames import shuffle_if_large, union_all
from millpond.scratch import Scratch

# Once a table has this many folders, the next write also compacts the smaller ones.
_MAX_WRITES = 12
# Compaction skips a folder that is more than this many times the size of all later folders combined.
_LARGE_WRITE_RATIO = 4
# A merge writes a new snapshot once the fraction of outdated rows exceeds this threshold.
_MAX_OUTDATED_RATIO = 0.25

_FILE = "_metadata.file_path AS _file"
_NO_TABLE = Version(0, "none", datetime.min, StructType(), (), ())
_locks: WeakValueDictionary[str, RLock] = WeakValueDictionary()
_registry_lock = RLock()


@dataclass
class CleanupResult:
    """Result of dropping old versions. ``left_behind`` lists orphaned folders from earlier runs, safe to delete."""

    dropped_versions: list[int] = field(default_factory=list)
    removed_folders: int = 0
    left_behind: list[str] = field(default_factory=list)


class Table:
    """The table stored at ``path``. If ``name`` is given, each commit updates that catalog view to the new version.

    A version consists of a snapshot folder and a few incremental folders. A merge adds one folder containing only the
    changed rows and the ids of outdated rows. Readers exclude outdated rows with an anti join (merge-on-read), so
    they see each commit atomically.

    Writes within an application are serialized by a lock. A commit that loses a race with another application raises
    :class:`ConcurrentWrite`. An empty partition value reads back as null, as in any partitioned Spark table.
    """

    def __init__(self, spark: SparkSession, path: str, name: CatalogName | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        files = Files(spark, self.path)
        self.folders = WriteFolders(spark, files, self.path)
        self._history = History(files, self.path)
        self._latest = _NO_TABLE
        self._found_compact: tuple[int, int | None] | None = None
        with _registry_lock:
            self._writing = _locks.setdefault(self.path, RLock())

    def exists(self) -> bool:
        """Return whether any writer has committed a version."""
        return self._current() is not _NO_TABLE

    def version(self, number: int | None = None) -> Version:
        """Return the metadata of a version, defaulting to the current one."""
        if number is not None:
            return self._history.get(number)
        if (current := self._current()) is _NO_TABLE:
            raise VersionUnavailable(f"there is no table at {self.path}")
        return current

    def version_numbers(self) -> range:
        """Return the version numbers that are still readable."""
        return self._history.retained_numbers()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the rows of a version, defaulting to the current one."""
        target_version = self.version(version)
        return self.folders.rows(target_version.writes, target_version.schema).drop(
            DIGEST, "_version"
        )

    def read_ids(self) -> DataFrame:
        """Read the ``_id`` of each current row, scanning far fewer files than a full read."""
        return self.folders.ids(self.version())

    def read_with_files(self) -> DataFrame:
        """Read the current rows, with each row's source file path in ``_file``."""
        current = self.version()
        return self.folders.rows(current.writes, current.schema, _FILE).drop(
            DIGEST, "_version"
        )

    def read_changes(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added between two versions.

        Version 0 represents the state before the table existed. If both versions share a snapshot, the outdated ids
        identify the removed rows, and only the incremental folders are scanned for added rows.
        """
        before = self.version(from_version) if from_version else _NO_TABLE
        after = self.version(to_version)
        schema = evolution.evolve_schema(before.schema, after.schema)
        added_writes = [write for write in after.writes if write not in before.writes]
        old_df = self.folders.rows(before.writes, schema)
        new_df = self.folders.rows(added_writes, schema)
        if len(added_writes) == len(after.writes):
            removed_df = old_df.join(
                new_df.select("_id", "_version"), ["_id", "_version"], "left_anti"
            )
        elif (outdated_df := self.folders.outdated(added_writes)) is not None:
            removed_df = old_df.join(
                outdated_df.filter(f"_before > {from_version}"), "_id", "left_semi"
            )
        else:
            removed_df = old_df.limit(0)
        return removed_df.drop(DIGEST, "_version"), new_df.filter(
            f"_version > {from_version}"
        ).drop(DIGEST, "_version")

    def publish(self) -> None:
        """Update the catalog view to the current version. Runs on every commit; call it once for a new catalog."""
        if self.name is not None:
            with self._writing:
                self.name.point_at(self.path, self.folders, self.version())

    def create(
        self, df: DataFrame, partition_by: Sequence[str] = (), **commit_options
    ) -> Version:
        """Create the table from ``df``, replacing any existing rows, schema and partitioning.

        As with all writes, ``commit_options`` accepts ``committed_at`` (default: now) and ``notes`` (commit metadata).
        """
        return self._commit(
            lambda draft: self._created(draft, df, partition_by), **commit_options
        )

    def append(
        self, df: DataFrame, partition_by: Sequence[str] = (), **commit_options
    ) -> Version:
        """Append rows that are known to be new. ``partition_by`` applies only if this call creates the table."""

        def change(draft: Version) -> Version:
            return (
                self._created(draft, df, partition_by)
                if draft.number == 1
                else self._appended(draft, df)
            )

        return self._commit(change, **commit_options)

    def upsert(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> Version:
        """Update rows with a matching ``_id`` and insert the rest. See :meth:`merge` for the options."""
        return self.merge(
            df.selectExpr("*", "false AS _delete"), partition_by, **options
        )

    def delete(self, ids_df: DataFrame, **details) -> Version:
        """Delete rows by ``_id`` from an existing table. Unknown and duplicate ids are ignored."""
        self.version()
        return self.merge(
            ids_df.selectExpr("_id", "true AS _delete").distinct(), **details
        )

    def merge(
        self,
        changes_df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        replace_rows: bool = False,
        newer_by: str | None = None,
        matches: MatchCounts | None = None,
        **details,
    ) -> Version:
        """Apply upserts and deletes in one commit, creating the table with ``partition_by`` if it does not exist.

        ``changes_df`` has one row per ``_id`` and a ``_delete`` flag. It is read more than once, so it should be saved
        or cached. New columns are added and mismatched types are widened. Columns missing from the changes keep
        their stored values in updated rows, unless ``replace_rows`` is set. With ``newer_by``, a row is only replaced
        by one with a greater value in that column, which must not be a partition column.

        A caller that has already repartitioned the changes by ``partition_by`` and computed ``_effect`` can pass
        ``matches`` to skip both steps, provided the table has not changed since.

        The version's notes record the ``inserted``, ``updated``, ``unchanged`` and ``deleted`` row counts and the
        ``type_changes``.
        """
        changes_df = merge.with_digest(changes_df)

        def change(draft: Version) -> Version:
            if draft.number == 1:
                upserts_df = changes_df.filter("NOT _delete").drop("_delete", "_effect")
                initial = (
                    draft
                    if matches is None
                    else replace(draft, notes={"inserted": matches.effects["inserted"]})
                )
                return self._created(
                    initial, upserts_df, partition_by, matches is not None
                )
            if newer_by in draft.partition_by:
                raise ValueError(
                    f"rows cannot be compared by their partition column {newer_by}"
                )
            if matches is not None and matches.version == draft.number - 1:
                return self._merged(
                    draft,
                    changes_df,
                    matches,
                    replace_rows,
                    tuple(partition_by) == draft.partition_by,
                )
            with Scratch(self.spark) as scratch:
                return self._merged(
                    draft,
                    *self._look_up(draft, changes_df, newer_by, scratch),
                    replace_rows,
                    False,
                )

        return self._commit(change, **details)

    def compact(
        self, max_files: int | None = None, partition_by: Sequence[str] | None = None
    ) -> Version:
        """Compact the incremental folders into a few files, including the snapshot unless it is much larger.

        With ``max_files`` per partition or a different ``partition_by``, the result is always a single snapshot. No
        version is committed if the table is already compact.
        """
        if max_files is not None and max_files < 1:
            raise ValueError(f"a partition needs at least one file, not {max_files}")
        with self._writing:
            current = self.version()
            partition_columns = (
                current.partition_by if partition_by is None else tuple(partition_by)
            )
            n_retained = (
                _count_large_writes(current.writes)
                if max_files is None and partition_columns == current.partition_by
                else 0
            )
            if (
                partition_columns == current.partition_by
                and len(current.writes) <= n_retained + 1
            ):
                if self._found_compact == (current.number, max_files):
                    return current
                stored_df = self.folders.rows(
                    current.writes[n_retained:], current.schema, _FILE
                )
                if not compaction.is_fragmented(
                    stored_df, partition_columns, max_files
                ):
                    self._found_compact = current.number, max_files
                    return current

            def change(draft: Version) -> Version:
                compacted = replace(
                    draft, operation="compact", partition_by=partition_columns
                )
                return self._written(
                    compacted,
                    n_retained,
                    lambda df: compaction.repartition_for_compaction(
                        df, partition_columns, max_files
                    ),
                )

            return self._commit(change)

    def drop_old_versions(
        self, retention_hours: float = 0, now: datetime | None = None
    ) -> CleanupResult:
        """Expire versions superseded at least ``retention_hours`` ago and remove the folders only they reference.

        The retention period must exceed the longest-running read query. Only folders written by this run are removed;
        other orphaned folders are reported by this call and every later one.
        """
        if retention_hours < 0:
            raise ValueError(f"the retention cannot be negative: {retention_hours}")
        with self._writing:
            if not (numbers := self.version_numbers()):
                return CleanupResult()
            cutoff = (now or _utc_now()) - timedelta(hours=retention_hours)
            n_expired = len(
                [
                    *takewhile(
                        lambda number: self.version(number).committed_at <= cutoff,
                        numbers[1:],
                    )
                ]
            )
            if n_expired:
                # An interrupted commit may not have updated the view, which must not reference expired folders.
                self.publish()
                self._history.drop(numbers[:n_expired])
            referenced = {
                write.folder
                for number in numbers[n_expired:]
                for write in self.version(number).writes
            }
            unreferenced = self.folders.unused(referenced, numbers[-1])
            if self.name is not None:
                self.name.forget(unreferenced)
            orphaned_paths = [
                self.folders.path(folder)
                for folder in unreferenced
                if not self.folders.remove(folder)
            ]
        return CleanupResult(
            list(numbers[:n_expired]),
            len(unreferenced) - len(orphaned_paths),
            orphaned_paths,
        )

    def _current(self) -> Version:
        latest = self._latest
        if not self._history.is_latest(latest.number) and (
            numbers := self.version_numbers()
        ):
            latest = self._latest = self._history.get(numbers[-1])
        return latest

    def _commit(
        self,
        change: Callable[[Version], Version],
        committed_at: datetime | None = None,
        notes: dict | None = None,
    ) -> Version:
        """Apply ``change`` to a draft of the next version, copied from the current one, and commit the result."""
        with self._writing:
            current = self._current()
            draft = change(replace(current, number=current.number + 1, notes={}))
            version = replace(
                draft,
                committed_at=committed_at or _utc_now(),
                notes=draft.notes | (notes or {}),
            )
            self._history.add(version)
            self._latest = version
            self.publish()
            return version

    def _created(
        self,
        draft: Version,
        df: DataFrame,
        partition_by: Sequence[str],
        is_rebalanced: bool = False,
    ) -> Version:
        empty_draft = replace(
            _NO_TABLE,
            number=draft.number,
            partition_by=tuple(partition_by),
            notes=draft.notes,
        )
        return replace(
            self._appended(empty_draft, df, is_rebalanced), operation="create"
        )

    def _appended(
        self, draft: Version, df: DataFrame, is_rebalanced: bool = False
    ) -> Version:
        df = merge.with_digest(df)
        draft = replace(
            draft,
            operation="append",
            schema=evolution.evolve_schema(draft.schema, df.schema),
        )
        return self._with_rows(
            draft, evolution.conform_to_schema(df, draft.schema), None, 0, is_rebalanced
        )

    def _look_up(
        self,
        draft: Version,
        changes_df: DataFrame,
        newer_by: str | None,
        scratch: Scratch,
    ) -> tuple[DataFrame, MatchCounts]:
        labelled_df = changes_df.drop("_effect").selectExpr("*", "'this' AS _table")
        is_small = (
            sum(write.rows for write in draft.writes) <= narrowing.MIN_ROWS_TO_PREFILTER
        )
        prefilter = (
            narrowing.no_op_filter
            if is_small
            else narrowing.build_pushdown_filter(changes_df, changes_df.count())
        )
        classified_df = with_effects(
            labelled_df, {"this": (self.folders, draft)}, newer_by, prefilter
        )
        staged_df, counts = scratch.save_measured(
            classified_df.drop("_table"), EFFECT_COUNTS
        )
        return staged_df, MatchCounts(
            draft.number - 1, {effect: counts[effect] for effect in EFFECTS}
        )

    def _merged(
        self,
        draft: Version,
        changes_df: DataFrame,
        matches: MatchCounts,
        replace_rows: bool,
        is_rebalanced: bool,
    ) -> Version:
        counts = matches.effects
        upserts_df = changes_df.filter("_effect IN ('inserted', 'updated')").drop(
            "_delete", "_effect"
        )
        schema = evolution.evolve_schema(draft.schema, upserts_df.schema)
        notes = {
            **counts,
            "type_changes": evolution.type_changes(draft.schema, upserts_df.schema),
        }
        merge_draft = replace(draft, operation="merge", schema=schema, notes=notes)
        n_outdated = counts["updated"] + counts["deleted"]
        if not n_outdated and not counts["inserted"]:
            return merge_draft

        df = evolution.conform_to_schema(upserts_df, schema)
        outdated_df = changes_df.filter("_effect IN ('updated', 'deleted')").selectExpr(
            "_id", f"{draft.number}L AS _before"
        )
        if (
            counts["updated"]
            and not replace_rows
            and (missing_columns := _missing_columns(draft.schema, upserts_df.schema))
        ):
            stored_df = narrowing.build_bloom_filter(outdated_df, n_outdated)(
                self.folders.rows(draft.writes, schema)
            )
            df = merge.preserve_stored_values(
                df, shuffle_if_large(stored_df, n_outdated), missing_columns
            )
            is_rebalanced = False
        if (
            counts["updated"]
            and not replace_rows
            and ALL_FIELDS in {*draft.schema.names} & {*upserts_df.columns}
        ):
            stored_df = narrowing.build_bloom_filter(outdated_df, n_outdated)(
                self.folders.rows(draft.writes, schema)
            )
            replaced_df = stored_df.join(
                shuffle_if_large(outdated_df, n_outdated), "_id", "left_semi"
            )
            df = merge.preserve_stored_fields(df, replaced_df, changes_df)
            is_rebalanced = False
        hinted_outdated_df = (
            shuffle_if_large(outdated_df, n_outdated) if n_outdated else None
        )
        return self._with_rows(
            merge_draft, df, hinted_outdated_df, n_outdated, is_rebalanced
        )

    def _with_rows(
        self,
        draft: Version,
        df: DataFrame,
        outdated_df: DataFrame | None,
        n_outdated: int,
        is_rebalanced: bool,
    ) -> Version:
        """Write new rows and outdated ids incrementally, or with compaction if a threshold has been reached."""
        writes = draft.writes
        n_retained = (
            len(writes) if len(writes) < _MAX_WRITES else _count_large_writes(writes)
        )
        if n_outdated + sum(
            write.outdates for write in writes
        ) > _MAX_OUTDATED_RATIO * sum(w.rows for w in writes):
            n_retained = 0

        def rebalance(output_df: DataFrame) -> DataFrame:
            skip_rebalance = is_rebalanced and n_retained == len(writes)
            return (
                output_df
                if skip_rebalance
                else compaction.rebalance_for_write(output_df, draft.partition_by)
            )

        return self._written(
            draft,
            n_retained,
            rebalance,
            df.selectExpr("*", f"{draft.number}L AS _version"),
            outdated_df,
        )

    def _written(
        self,
        draft: Version,
        n_retained: int,
        repartition: Callable[[DataFrame], DataFrame],
        df: DataFrame | None = None,
        outdated_df: DataFrame | None = None,
    ) -> Version:
        """Keep the first ``n_retained`` folders and rewrite the rest into one, with any new rows and outdated ids."""
        retained = draft.writes[:n_retained]
        to_rewrite = draft.writes[n_retained:]
        if to_rewrite or df is None:
            stored_df = self.folders.rows(to_rewrite, draft.schema)
            stored_df = (
                stored_df
                if outdated_df is None
                else stored_df.join(outdated_df, "_id", "left_anti")
            )
            df = stored_df if df is None else df.unionByName(stored_df)
        outdated_dfs = (
            [
                ids
                for ids in (self.folders.outdated(to_rewrite), outdated_df)
                if ids is not None
            ]
            if retained
            else []
        )
        write = self.folders.write(
            draft, repartition(df), union_all(outdated_dfs) if outdated_dfs else None
        )
        if not write.rows and not write.outdates:
            self.folders.remove(write.folder)
            return replace(draft, writes=retained)
        return replace(draft, writes=(*retained, write))


def _count_large_writes(writes: Sequence[Write]) -> int:
    """Count the leading writes that are each much larger than all later ones combined, excluding the last write."""
    sizes = [write.rows + write.outdates for write in writes]
    return len(
        [
            *takewhile(
                lambda i: sizes[i] > _LARGE_WRITE_RATIO * sum(sizes[i + 1 :]),
                range(len(sizes) - 1),
            )
        ]
    )


def _missing_columns(stored: StructType, incoming: StructType) -> list[str]:
    present = {*incoming.names, ORIGINAL_KINDS}
    return [
        column.name
        for column in stored
        if column.name not in present and column.dataType != NullType()
    ]


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
