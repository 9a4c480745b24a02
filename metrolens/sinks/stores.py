"""Named tables that are replaced whole and atomically, alone or several together.

A new version is written beside the table that it replaces, and only then made current. So a write that fails, at
whatever point, leaves the earlier tables whole and readable.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens import filesystem
from metrolens.csv_dialect import CSV_READ_OPTIONS
from metrolens.operators.frequency import FEED_SLACK, FrequencySketch, SketchedFrame
from metrolens.operators.rows import create_empty_df, quoted
from metrolens.runtime import materialize
from metrolens.schemas import INPUT_SCHEMAS, conform_schema
from metrolens.sinks.layout import Layout, metro_folder
from metrolens.sinks.small_files import INDEX_SCHEMA, read_parquet_folders

KEY = "geo_id"
_PUBLISH_LOCK = threading.Lock()


def validate_table_name(name: str) -> str:
    """A table name that is safe in a path and in SQL; anything but a plain word is refused."""
    if not name.isidentifier():
        raise ValueError(f"Not a table name: {name!r}")
    return name


@dataclass(frozen=True)
class TableVersion:
    """One written state of a table: the folder or table that is its ``place``, and what is known of its content."""

    place: str
    rows: int | None = None
    schema: str | None = None
    layout: Layout = Layout()
    key: str = KEY


class TableStore(ABC):
    """A place for named tables.

    ``names`` gives the store's own name for any table, as in ``{"region_lookup": "my_regions"}``, and for any
    column, as in ``{"region_lookup.geo_id": "metro"}``. Callers always see the library's names.
    """

    def __init__(
        self, spark: SparkSession, names: Mapping[str, str] | None = None
    ) -> None:
        self.spark, self._names = spark, dict(names or {})
        self._staged: dict[str, TableVersion] = {}
        self._is_draft = False

    @contextmanager
    def release(self) -> Iterator[Self]:
        """A draft of the store, whose new tables all become current as the block ends, or none if it fails.

        Only the draft sees them until then. A release inside a draft is part of that draft.
        """
        if self._is_draft:
            yield self
            return
        draft = self.snapshot()
        draft._staged, draft._is_draft = {}, True
        try:
            yield draft
            if draft._staged:
                self._publish(draft._staged)
        except BaseException:
            for version in draft._staged.values():
                self._discard(version.place)
            raise

    def snapshot(self) -> Self:
        """A view in which all tables are of one release, as far as the store keeps earlier ones."""
        return copy.copy(self)

    def overwrite_table(
        self, name: str, df: DataFrame, layout: Layout = Layout()
    ) -> DataFrame:
        """Create the table, or replace its columns and rows, and return it as stored. ``df`` may read the old table."""
        table = self._table(name)
        own = df.toDF(*self._own_columns(name, df.columns))
        layout = replace(
            layout, sketch_keys=self._own_columns(name, layout.sketch_keys)
        )
        with self.release() as draft:
            if table in draft._staged:
                raise ValueError(f"Table {name} is written twice in one release.")
            draft._staged[table] = self._stage(table, own, self._key(name), layout)
        return self.scan_table(name)

    def scan_table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table, whole or by column."""
        return self._translated(name, self._open(self._version(name))).select(
            *(columns or ["*"])
        )

    def scan_metro(self, name: str, geo_id: str) -> DataFrame:
        """Read one metro's rows, from its own bucket, folder or index entries where the table has those."""
        return self.scan_table(name).filter(F.col(KEY) == geo_id)

    def scan_sketched(self, name: str, keys: Sequence[str]) -> SketchedFrame:
        """Read a table once, for a join on ``keys``."""
        return SketchedFrame.of(materialize(self.scan_table(name)), keys, FEED_SLACK)

    def row_count(self, name: str) -> int:
        """A table's rows. They are not counted again if their number was noted as they were written."""
        rows = self._version(name).rows
        return self.scan_table(name).count() if rows is None else rows

    def buckets(self, name: str) -> int | None:
        """The number of buckets that a table's metros lie in, if they do."""
        return self._version(name).layout.buckets

    def has(self, name: str) -> bool:
        """Whether the table exists."""
        return self._exists(self._version(name).place)

    def provides(self, name: str) -> bool:
        """Whether the table exists, or has been given a name and so is expected to."""
        return name in self._names or self.has(name)

    def _version(self, name: str) -> TableVersion:
        table = self._table(name)
        return (
            self._staged.get(table)
            or self._current(table)
            or TableVersion(table, key=self._key(name))
        )

    def _table(self, name: str) -> str:
        return validate_table_name(self._names.get(name, name))

    def _key(self, name: str) -> str:
        return self._columns(name).get(KEY, KEY)

    def _columns(self, name: str) -> dict[str, str]:
        return {
            key.removeprefix(f"{name}."): own
            for key, own in self._names.items()
            if key.startswith(f"{name}.")
        }

    def _own_columns(self, name: str, columns: Sequence[str]) -> list[str]:
        return [self._columns(name).get(column, column) for column in columns]

    def _translated(self, name: str, stored: DataFrame) -> DataFrame:
        usual = {own.lower(): column for column, own in self._columns(name).items()}
        return stored.toDF(*[usual.get(own.lower(), own) for own in stored.columns])

    def _current(self, table: str) -> TableVersion | None:
        """The current version of a table, unless that simply lies under the table's name."""
        return None

    @abstractmethod
    def _stage(
        self, table: str, df: DataFrame, key: str, layout: Layout
    ) -> TableVersion:
        """Write a version under the store's own names, where no reader sees it. ``key`` names the metro id."""

    @abstractmethod
    def _publish(self, versions: Mapping[str, TableVersion]) -> None:
        """Make these versions of their tables current."""

    @abstractmethod
    def _discard(self, place: str) -> None:
        """Give up a version that this run staged."""

    @abstractmethod
    def _open(self, version: TableVersion) -> DataFrame:
        """The rows of a version, under the store's own names."""

    @abstractmethod
    def _exists(self, place: str) -> bool:
        """Whether a table lies there."""


def read_stored_inputs(store: TableStore | None, *names: str) -> dict[str, DataFrame]:
    """Those of the named input tables that the store provides, each read once, to use in place of a folder's."""
    schemas = {
        name: INPUT_SCHEMAS[name] for name in names if store and store.provides(name)
    }
    return {
        name: materialize(
            conform_schema(store.scan_table(name, schema.fieldNames()), schema)
        )
        for name, schema in schemas.items()
    }


class ParquetStore(TableStore):
    """Tables in files under a common root: Parquet, unless their layout says otherwise.

    Every version of a table has a folder of its own, ``<table>/v-<id>``, that never changes. A small file per
    release, ``_releases/<number>.json``, names the folder of each table, and the one with the highest number is
    current. It appears by a single rename, so a reader sees all of a release or nothing of it, and can go on reading
    while later ones are published. Nothing is deleted; ``unused_folders`` lists what may be. A plain folder under a
    table's name is read as that table until a release has one.
    """

    def __init__(
        self, spark: SparkSession, root: str, names: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(spark, names)
        self.root = root.rstrip("/")
        self._pinned: dict[str, TableVersion] | None = None
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """The folder that holds the table's current files."""
        return f"{self.root}/{self._version(name).place}"

    def latest_release(self) -> int:
        """The number of the current release; 0 before the first."""
        return filesystem.find_last_file_number(self.spark, self._release_file)

    def snapshot(self, release: int | None = None) -> Self:
        """The store as it is now, or as it was at an earlier ``release``, whatever is published afterwards."""
        view = super().snapshot()
        if release is not None or self._pinned is None:
            view._pinned = self._tables_of(
                self.latest_release() if release is None else release
            )
        return view

    def restore(self, release: int, *names: str) -> None:
        """Make these tables what they were at an earlier release, by a new one. No data is copied."""
        earlier = self._tables_of(release)
        self._publish({table: earlier[table] for table in map(self._table, names)})

    def point_to(self, name: str, folder: str) -> None:
        """Let the table be what lies in this folder of the root, which its own writer keeps up to date."""
        if self._version(name).place != folder:
            self._publish({self._table(name): TableVersion(folder)})

    def unused_folders(self, kept_releases: int = 2) -> list[str]:
        """The version folders that none of the latest releases names. They can go once no job is running."""
        latest = self.latest_release()
        children = filesystem.child_names
        kept = range(max(latest - kept_releases, 0) + 1, latest + 1)
        used = {
            version.place
            for number in {*kept, latest}
            for version in self._tables_of(number).values()
        }
        tables = filter(str.isidentifier, children(self.spark, self.root))
        places = [
            f"{table}/{name}"
            for table in tables
            for name in children(self.spark, f"{self.root}/{table}")
        ]
        return [
            f"{self.root}/{place}"
            for place in places
            if "/v-" in place and place.partition(".")[0] not in used
        ]

    def scan_metro(self, name: str, geo_id: str) -> DataFrame:
        version = self._version(name)
        if not version.layout.by_metro:
            return super().scan_metro(name, geo_id)
        own = replace(version, place=f"{version.place}/{metro_folder(geo_id)}")
        rows = (
            self._open(own)
            if self._exists(own.place)
            else create_empty_df(self.spark, StructType.fromDDL(version.schema))
        )
        return self._translated(name, rows)

    def scan_sketched(self, name: str, keys: Sequence[str]) -> SketchedFrame:
        view = self.snapshot()
        version = view._version(name)
        rows = view.scan_table(name)
        if list(version.layout.sketch_keys) != self._own_columns(name, keys):
            return SketchedFrame.of(rows, keys, FEED_SLACK)
        schema = self._sketch(version).counts.schema
        counts = self.spark.read.schema(schema).parquet(
            f"{self.root}/{version.place}.sketch"
        )
        return SketchedFrame(
            rows, FrequencySketch(self._translated(name, counts), FEED_SLACK)
        )

    def _current(self, table: str) -> TableVersion | None:
        return self.snapshot()._pinned.get(table)

    def _stage(
        self, table: str, df: DataFrame, key: str, layout: Layout
    ) -> TableVersion:
        place = f"{table}/v-{uuid.uuid4().hex}"
        written = Observation()
        folder = f"{self.root}/{place}"
        if layout.buckets:
            with self._passing_table() as name:
                layout.writer(df, key, written).saveAsTable(
                    name, path=filesystem.qualify_path(self.spark, folder)
                )
        elif mounted := self._mounted_metros(folder, layout):
            filesystem.ensure_directory(self.spark, folder)
            layout.index_writer(df, key, written, mounted).save(f"{folder}.index")
        else:
            layout.writer(df, key, written).save(folder)
        version = TableVersion(
            place, written.get["rows"], df.schema.toNullable().toDDL(), layout, key
        )
        if layout.sketch_keys:
            self._sketch(version).counts.write.parquet(f"{folder}.sketch")
        return version

    def _mounted_metros(self, folder: str, layout: Layout) -> str | None:
        """The path by which tasks can open a Parquet file per metro themselves, if the table has those and they can."""
        is_split = layout.by_metro and layout.file_format == "parquet"
        return filesystem.get_local_path(self.spark, folder) if is_split else None

    def _sketch(self, version: TableVersion) -> FrequencySketch:
        return FrequencySketch.of(
            self._open(version), version.layout.sketch_keys, FEED_SLACK
        )

    def _publish(self, versions: Mapping[str, TableVersion]) -> None:
        """If another writer takes the next number first, its tables are kept and the number after it is tried."""
        with _PUBLISH_LOCK:
            published = False
            while not published:
                latest = self.latest_release()
                tables = {
                    table: asdict(version)
                    for table, version in {
                        **self._tables_of(latest),
                        **versions,
                    }.items()
                }
                published = filesystem.create_whole(
                    self.spark, self._release_file(latest + 1), json.dumps(tables)
                )

    def _discard(self, place: str) -> None:
        """No release names the folder, so it is among the ``unused_folders``."""

    def _open(self, version: TableVersion) -> DataFrame:
        if version.schema is None:
            return self.spark.read.parquet(f"{self.root}/{version.place}")
        if version.place not in self._opened:
            self._opened[version.place] = self._read(version)
        return self._opened[version.place]

    def _read(self, version: TableVersion) -> DataFrame:
        folder = f"{self.root}/{version.place}"
        layout = version.layout
        if not layout.buckets:
            schema = StructType.fromDDL(version.schema)
            if (mounted := self._mounted_metros(folder, layout)) and filesystem.exists(
                self.spark, f"{folder}.index"
            ):
                index = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}.index")
                return read_parquet_folders(index, mounted, schema, version.rows)
            reader = (
                self.spark.read.options(**CSV_READ_OPTIONS)
                if layout.file_format == "csv"
                else self.spark.read
            )
            return reader.load(folder, layout.file_format, schema).select(
                *map(quoted, schema.names)
            )
        location = (
            filesystem.qualify_path(self.spark, folder)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        buckets = f"CLUSTERED BY ({quoted(version.key)}) INTO {layout.buckets} BUCKETS"
        with self._passing_table() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({version.schema}) USING parquet {buckets} LOCATION '{location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Spark knows of buckets only through its catalog. The entry is an external one, so it leaves its files."""
        name = f"metrolens_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _exists(self, place: str) -> bool:
        if "/" in place:
            return filesystem.exists(self.spark, f"{self.root}/{place}")
        return any(
            not name.startswith("v-")
            for name in filesystem.child_names(self.spark, f"{self.root}/{place}")
        )

    def _release_file(self, number: int) -> str:
        return f"{self.root}/_releases/{number:010d}.json"

    def _tables_of(self, release: int) -> dict[str, TableVersion]:
        tables = (
            json.loads(filesystem.read_text(self.spark, self._release_file(release)))
            if release
            else {}
        )
        return {
            table: TableVersion(**entry | {"layout": Layout(**entry["layout"])})
            for table, entry in tables.items()
        }


class CatalogStore(TableStore):
    """Tables in an existing database of the session's catalog.

    A failed write changes nothing. But a catalog has no transactions, so the finished tables of a release take their
    names one after another, and a reader at that moment may miss one.
    """

    def __init__(
        self, spark: SparkSession, database: str, names: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(spark, names)
        self.database = database

    def buckets(self, name: str) -> int | None:
        (described,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.database}.{self._version(name).place} AS JSON"
        ).first()
        about = json.loads(described)
        return (
            about["num_buckets"]
            if about.get("bucket_columns") == [self._key(name)]
            else None
        )

    def scan_sketched(self, name: str, keys: Sequence[str]) -> SketchedFrame:
        return SketchedFrame.of(self.scan_table(name), keys, FEED_SLACK)

    def _stage(
        self, table: str, df: DataFrame, key: str, layout: Layout
    ) -> TableVersion:
        staging = f"{table}_new_{uuid.uuid4().hex[:8]}"
        written = Observation()
        layout.writer(df, key, written).saveAsTable(f"{self.database}.{staging}")
        return TableVersion(staging, written.get["rows"])

    def _publish(self, versions: Mapping[str, TableVersion]) -> None:
        former = {
            table: f"{table}_old_{uuid.uuid4().hex[:8]}"
            for table in versions
            if self._exists(table)
        }
        with ExitStack() as undoing:
            for old, new in [
                *former.items(),
                *[(version.place, table) for table, version in versions.items()],
            ]:
                self._rename(old, new)
                undoing.callback(self._rename, new, old)
            undoing.pop_all()
        for table in former.values():
            self.spark.sql(f"DROP TABLE {self.database}.{table}")

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.database}.{old} RENAME TO {self.database}.{new}"
        )

    def _discard(self, place: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{place}")

    def _open(self, version: TableVersion) -> DataFrame:
        return self.spark.table(f"{self.database}.{version.place}")

    def _exists(self, place: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{place}")
