"""Fuzzy matching of misspelt country names against the country dimension."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    md5,
    overlay,
    regexp_replace,
    sequence,
    struct,
    translate,
    unhex,
    when,
)

from macropanel.operators.skew import salted_join
from macropanel.warehouse.dimensions import keys_by_name

# Accented Latin, Greek and Cyrillic letters, and their unaccented equivalents.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x500))
    if not unicodedata.is_normalized("NFD", letter)
)
_PLAIN = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def normalise_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents, whitespace and punctuation."""
    return regexp_replace(
        translate(lower(name), _ACCENTED, _PLAIN), r"[^\p{L}\p{N}]", ""
    )


def suggest_names(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each staged name missing from the dimension, with its closest match if there is one.

    Names match if their normalised forms are equal after deleting at most one character from each,
    which covers an insertion, deletion, substitution or transposition. `n_left_out` counts the
    deleted characters. Matches are ranked by fewest deletions, then lowest key. Candidates are
    deduplicated to the best one per variant first, so similar names cannot fan out the join.

    Both joins are hinted as sort-merge joins. Spark would estimate the broadcast size from the
    dimension's compressed files, ignoring that each name explodes into one variant per character.
    """
    known_names = keys_by_name(countries)
    name_counts = staged.groupBy("country_name").agg(
        count_distinct("row_id").alias("n_rows")
    )
    # An anti join would be pushed below the aggregation, shuffling all rows of a name to one task.
    known_flags = known_names.select("country_name", lit(True).alias("is_known")).hint(
        "merge"
    )
    unknown_names = (
        name_counts.join(known_flags, "country_name", "left")
        .filter("is_known IS NULL")
        .drop("is_known")
    )

    candidate = struct(
        "n_left_out", "country_key", col("country_name").alias("suggested_name")
    )
    candidates = (
        _deletion_variants(known_names)
        .groupBy("form")
        .agg(F.min(candidate).alias("offer"))
        .hint("merge")
    )
    matches = salted_join(
        _deletion_variants(unknown_names),
        candidates,
        ["form"],
        "left",
        spread_by="country_name",
    )
    scored_candidate = col("offer").withField(
        "n_left_out", col("n_left_out") + col("offer.n_left_out")
    )
    best_matches = matches.groupBy("country_name", "n_rows").agg(
        F.min(scored_candidate).alias("best")
    )
    return best_matches.select(
        "country_name",
        "n_rows",
        "best.suggested_name",
        "best.country_key",
        "best.n_left_out",
    )


def _deletion_variants(names: DataFrame) -> DataFrame:
    """Explode each normalised name into itself and its one-character deletions, hashed as `form`."""
    position = col("place")
    df = names.withColumn("folded", normalise_name("country_name"))
    df = df.withColumn("place", explode(sequence(lit(0), length("folded"))))
    variant = when(position == 0, col("folded")).otherwise(
        overlay("folded", lit(""), position, 1)
    )
    columns = {"form": unhex(md5(variant)), "n_left_out": (position > 0).cast("int")}
    return df.withColumns(columns).drop("folded", "place")
