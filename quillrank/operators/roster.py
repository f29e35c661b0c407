"""The roster: a lookup from every listed spelling (alias) to a person's primary name.

It is built from ``line_id, department, line_text`` rows whose text has the form ``alias = primary name``.
The primary names it maps to are its *members*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode_outer,
    get,
    lit,
    max_by,
    nullif,
    regexp_extract,
    struct,
    when,
)

from quillrank.functions import records
from quillrank.settings import DEFAULT_REPORTS, ReportNames
from quillrank.workspace import materialize

# Each name in a roster line starts and ends with a word character. The character classes are
# explicit because the meaning of \b changed from Unicode to ASCII in Java 19.
_NAME_PATTERN = r"((?=[\p{L}\p{Nd}_]).*(?:[\p{L}\p{Nd}]\p{Mn}*+|_))"
LINE_PATTERN = rf"{_NAME_PATTERN}\s*=\s*{_NAME_PATTERN}"

_ENTRY_COLUMNS = ("alias", "primary_name", "department", "line_id")


class MalformedRosterError(ValueError):
    """Raised in strict mode when a roster line cannot be parsed."""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``alias`` and ``primary_name`` columns, both null for malformed lines."""
    alias, primary_name = (
        nullif(regexp_extract("line_text", LINE_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return lines.withColumns({"alias": alias, "primary_name": primary_name})


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return ``alias, primary_name, department, line_id`` for every well-formed line."""
    return parse_lines(lines).dropna(subset="alias").select(*_ENTRY_COLUMNS)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed, including blank ones."""
    return lines.filter(~coalesce(col("line_text").rlike(LINE_PATTERN), lit(False)))


def latest_entries(entries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the entry with the highest ``line_id`` for each alias within ``scope``."""
    latest = max_by(struct(*entries.columns), "line_id").alias("latest")
    return entries.groupBy(*scope, "alias").agg(latest).select("latest.*")


def load_roster(
    lines: DataFrame, scope: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return ``alias, primary_name, department, line_id`` from the last line for each alias.

    ``scope=["department"]`` deduplicates within each department. Malformed lines are dropped, or
    raise if ``strict``. The result is materialized so that the join strategy is based on its actual size.
    """
    if strict and (examples := malformed_lines(lines).orderBy("line_id").take(5)):
        details = "; ".join(
            f"line {row.line_id}: {row.line_text!r}" for row in examples
        )
        raise MalformedRosterError(f"malformed roster lines, beginning with {details}")
    entries = parse_lines(lines).select(*_ENTRY_COLUMNS)
    # Malformed lines aggregate into one null-alias row. Filtering them earlier would evaluate the regex again.
    return materialize(latest_entries(entries, scope)).dropna(subset="alias")


def distinct_members(roster: DataFrame) -> DataFrame:
    """Return the distinct primary names as ``member``."""
    return roster.select(col("primary_name").alias("member")).distinct()


def affiliations(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Return ``member, department`` for every department that lists the member as a primary name."""
    member_departments = (
        valid_lines(lines)
        .select(col("primary_name").alias("member"), "department")
        .distinct()
    )
    return materialize(
        member_departments.join(distinct_members(roster), "member", "left_semi")
    )


def with_report(
    nodes: DataFrame,
    roster: DataFrame,
    reports: ReportNames = DEFAULT_REPORTS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add a ``report`` column: the faculty report for roster aliases, otherwise the venue report."""
    aliases = roster.select(
        *scope, col("alias").alias("node"), lit(reports.faculty).alias("report")
    )
    return nodes.join(aliases, [*scope, "node"], "left").fillna(
        {"report": reports.venues}
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return ``line_id, department, problem, alias, primary_name`` for each line that fails validation.

    ``problem`` is the first that applies: ``malformed``; ``overridden`` by a later line with a different
    primary name; ``repeat`` of an earlier line in the same department; ``primary_not_own_alias``.
    """
    parsed = materialize(parse_lines(lines).drop("line_text"))
    valid_entries = parsed.dropna(subset="alias")
    roster = materialize(latest_entries(valid_entries).select("alias", "primary_name"))
    entry_keys = ["department", "alias", "primary_name"]
    first_lines = materialize(
        valid_entries.groupBy(*entry_keys).agg(F.min("line_id").alias("first_line_id"))
    )
    problem = (
        when(col("alias").isNull(), "malformed")
        .when(col("alias_maps_to") != col("primary_name"), "overridden")
        .when(col("first_line_id") < col("line_id"), "repeat")
        .when(
            ~col("primary_maps_to").eqNullSafe(col("primary_name")),
            "primary_not_own_alias",
        )
    )
    return (
        parsed.join(first_lines, entry_keys, "left")
        .join(roster.toDF("alias", "alias_maps_to"), "alias", "left")
        .join(roster.toDF("primary_name", "primary_maps_to"), "primary_name", "left")
        .select(
            "line_id", "department", problem.alias("problem"), "alias", "primary_name"
        )
        .dropna(subset="problem")
    )


def resolve_alias_chains(roster: DataFrame) -> DataFrame:
    """Resolve aliases transitively to ``alias, final_name, hops``, with nulls for chains that reach a cycle.

    Uses pointer jumping: each iteration doubles the span of every unresolved pointer, so a chain of
    n names takes log n iterations. Once an iteration resolves nothing, only cycles remain.
    """
    is_own_alias = col("alias") == col("primary_name")
    pointers = roster.select(
        "alias",
        col("primary_name").alias("target"),
        (~is_own_alias).cast("bigint").alias("hops"),
        is_own_alias.alias("closed"),
    )
    prev_unresolved_count = None
    while (unresolved_count := pointers.filter("NOT closed").count()) not in (
        0,
        prev_unresolved_count,
    ):
        next_pointers = pointers.toDF(
            "target", "next_target", "next_hops", "next_closed"
        )
        advanced_pointers = (
            pointers.filter("NOT closed")
            .join(next_pointers, "target", "left")
            .select(
                "alias",
                coalesce("next_target", "target").alias("target"),
                (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
                coalesce("next_closed", lit(True)).alias("closed"),
            )
        )
        pointers = materialize(pointers.filter("closed").unionByName(advanced_pointers))
        prev_unresolved_count = unresolved_count
    is_resolved = col("closed")
    return pointers.select(
        "alias",
        when(is_resolved, col("target")).alias("final_name"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
    )


def build_roster_from_person_pages(pages: DataFrame) -> DataFrame:
    """Build ``alias, primary_name, primaries`` from pages that list a person's primary name first.

    A name listed first on any page maps to itself; any other maps to its lexicographically smallest candidate.
    """
    candidates = (
        pages.select(records.extract_distinct_names())
        .select(get("names", 0).alias("offered"), explode_outer("names").alias("alias"))
        .dropna(subset="alias")
        .distinct()
    )
    is_primary_name = bool_or(col("offered") == col("alias"))
    return candidates.groupBy("alias").agg(
        when(is_primary_name, col("alias"))
        .otherwise(F.min("offered"))
        .alias("primary_name"),
        count("*").cast("int").alias("primaries"),
    )
