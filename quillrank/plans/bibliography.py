"""Access to a bibliography's tables and the derived DataFrames that most queries start from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from quillrank.functions import records
from quillrank.graph.model import (
    Graph,
    NumberedGraph,
    build_graph,
    graph_from_link_lists,
)
from quillrank.operators.credits import credit_members
from quillrank.operators.roster import affiliations, load_roster
from quillrank.sources.dump_archive import restore_dumps
from quillrank.sources.tables import read_table
from quillrank.workspace import new_folder


class Bibliography:
    """A directory of Parquet tables whose schemas are defined in :mod:`quillrank.sources.tables`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        """Return the table's path, which may be a single file or a directory."""
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self.path(name), name)

    @cached_property
    def publications(self) -> DataFrame:
        return self.table("publications")

    @cached_property
    def roster_lines(self) -> DataFrame:
        return self.table("roster_lines")

    @cached_property
    def roster(self) -> DataFrame:
        """The alias lookup table, with columns ``alias, primary_name, department, line_id``."""
        return load_roster(self.roster_lines)

    @cached_property
    def affiliations(self) -> DataFrame:
        """The distinct ``member, department`` pairs."""
        return affiliations(self.roster_lines, self.roster)

    def texts(self) -> DataFrame:
        """Return the raw XML of each record as ``record_id, record_xml``."""
        return self.publications.select("record_id", records.XML_COLUMN)

    def parsed(self, *fields: Column | str) -> DataFrame:
        """Return parsed records as ``record_id, names, venue, fields...``, without deduplicating."""
        return self.publications.select(
            "record_id", records.names(), records.venue(), *fields
        )

    def credits(self, *fields: Column | str) -> DataFrame:
        """Return ``record_id, venue, fields..., members`` for every record with at least one member."""
        return credit_members(self.parsed(*fields), self.roster)

    def graph(self, numbered: bool = False) -> Graph | NumberedGraph:
        """Build the graph of roster members and venues."""
        return build_graph(self.credits(), numbered=numbered)

    def link_graph(self) -> Graph:
        """Load the precomputed citation graph."""
        return graph_from_link_lists(self.table("link_lists"))

    def restored_dumps(self) -> str:
        """Restore the archived dumps as XML files in a new directory and return its path."""
        dump_dir = new_folder(self._spark, "dumps")
        restore_dumps(self.table("dump_blocks"), dump_dir)
        return dump_dir
