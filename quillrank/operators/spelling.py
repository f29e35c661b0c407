"""Normalization and fuzzy matching of name and venue spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    length,
    levenshtein,
    lit,
    min_by,
    overlay,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quillrank.functions import records, text
from quillrank.operators.credits import explode_names
from quillrank.operators.tiles import repartition_for_fanout
from quillrank.workspace import materialize


def count_records(df: DataFrame) -> DataFrame:
    """Count distinct ``record_id`` values as ``records``, grouped by all other columns."""
    group_keys = [column for column in df.columns if column != "record_id"]
    return df.distinct().groupBy(*group_keys).agg(count("*").alias("records"))


def values_with_ampersand(publications: DataFrame) -> DataFrame:
    """Return ``kind, raw, records`` for every name and venue that may contain an XML entity."""
    parsed = publications.filter(col(records.XML_COLUMN).contains("&")).select(
        "record_id", records.names(), records.venue()
    )
    unpivoted = parsed.selectExpr(
        "record_id", "stack(2, 'name', names, 'venue', array(venue)) AS (kind, raw)"
    )
    return count_records(
        unpivoted.withColumn("raw", explode("raw")).filter(col("raw").contains("&"))
    )


def decode_references(df: DataFrame, entities: DataFrame) -> DataFrame:
    """Add a ``decoded`` column by replacing the known character references in ``raw`` in a single pass.

    The rows of ``df`` must be distinct. ``entities`` has columns ``entity_name, code_point``.
    Unknown and invalid references are left unchanged.
    """
    entity_lookup = entities.select(
        concat(lit("&"), "entity_name", lit(";")).alias("piece"), "code_point"
    )
    tokens = df.select(
        "*",
        posexplode_outer(text.split_character_references("raw")).alias(
            "position", "piece"
        ),
    )
    decoded_token = coalesce(
        text.code_point_to_char(
            coalesce(text.parse_numeric_reference("piece"), "code_point")
        ),
        "piece",
    )
    sorted_tokens = sort_array(
        collect_list(struct("position", decoded_token.alias("readable")))
    )
    return (
        tokens.join(entity_lookup, "piece", "left")
        .groupBy(*df.columns)
        .agg(array_join(sorted_tokens["readable"], "").alias("decoded"))
    )


def venue_variants(parsed: DataFrame) -> DataFrame:
    """Return ``venue, preferred, records`` for venues that differ only in case, punctuation or entities."""
    spellings = count_records(parsed.select("record_id", "venue")).withColumn(
        "folded", text.normalize_venue("venue")
    )
    spellings = materialize(spellings).filter("folded <> ''")
    groups = spellings.groupBy("folded").agg(
        count("*").alias("variants"),
        min_by("venue", struct(-col("records"), "venue")).alias("preferred"),
    )
    return spellings.join(materialize(groups.filter("variants > 1")), "folded").select(
        "venue", "preferred", "records"
    )


def propose_aliases(parsed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return ``name, alias, member, reason, records`` for names not in the roster that fuzzy-match an alias.

    ``reason`` is ``one_edit`` for an edit distance of 1, otherwise ``same_ends`` for the same first and
    last word. Both use equi-joins on blocking keys, so only near matches are ever compared.
    """
    aliases = roster.select("alias", col("primary_name").alias("member"))
    name_counts = count_records(
        explode_names(parsed).select("record_id", "name").filter("name <> ''")
    )
    unmatched = materialize(
        name_counts.join(aliases.selectExpr("alias AS name"), "name", "left_anti")
    )
    pair_columns = ["name", "alias", "member", "records"]
    name_hashes = _with_deletion_hashes(unmatched, "name", aliases, "alias")
    edit_candidates = name_hashes.join(
        _with_deletion_hashes(aliases, "alias", unmatched, "name"), "shortening"
    )
    word_candidates = unmatched.withColumn("ends", _first_and_last_words("name")).join(
        aliases.withColumn("ends", _first_and_last_words("alias")), "ends"
    )
    is_one_edit = levenshtein("name", "alias", 1) == 1
    reason = when(is_one_edit, "one_edit").when(
        _first_and_last_words("name") == _first_and_last_words("alias"), "same_ends"
    )
    candidates = (
        edit_candidates.select(*pair_columns)
        .union(word_candidates.select(*pair_columns))
        .distinct()
    )
    return candidates.select(
        "name", "alias", "member", reason.alias("reason"), "records"
    ).dropna(subset="reason")


def _first_and_last_words(column: str) -> Column:
    words = text.tokenize_name(column)
    return when(
        size(words) > 1, concat_ws(" ", element_at(words, 1), element_at(words, -1))
    )


def _with_deletion_hashes(
    df: DataFrame, column: str, other_df: DataFrame, other_column: str
) -> DataFrame:
    """Explode each string into ``shortening`` hashes of itself and of every single-character deletion.

    Two strings at edit distance 1 share at least one hash. Strings whose length rules out any match
    in ``other_df`` are dropped.
    """
    other_length = length(other_column)
    lengths = other_df.select(
        explode(sequence(other_length - 1, other_length + 1)).alias("length")
    ).distinct()
    candidates = df.withColumn("length", length(column)).join(
        materialize(lengths), "length", "left_semi"
    )
    deletions = repartition_for_fanout(candidates, column).withColumn(
        "cut", explode(sequence(lit(0), "length"))
    )
    deletion_hash = xxhash64(overlay(column, lit(""), col("cut") + 1, 1)).alias(
        "shortening"
    )
    # Spark's size estimate ignores the explode fan-out, so force a sort-merge join to prevent a broadcast.
    return deletions.select(*df.columns, deletion_hash).hint("merge")
