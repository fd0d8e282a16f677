"""Fuzzy matching of misspelt names to known names."""

from pyspark.sql import DataFrame

from batchbook.concurrency import run_in_parallel
from batchbook.functions.text import fold_name
from batchbook.operators.edit_distance import find_nearest_names
from batchbook.operators.joins import lookup
from batchbook.sources.scratch import materialize


def suggest_names(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Match each unknown (scope, value) to the nearest known value in the same scope.

    Matching ignores case, accents and extra spaces, and allows an edit distance of up to two. Adds
    the columns ``suggestion``, ``distance`` and ``tied``, which are null if there is no match.
    """
    candidates = known.select("scope", "value", fold_name("value")).toDF(
        "scope", "name", "text"
    )
    queries, candidates = run_in_parallel(
        unknown.sparkSession,
        lambda: materialize(unknown.withColumn("text", fold_name("value"))),
        lambda: materialize(candidates),
    )
    best_matches = find_nearest_names(queries, candidates).withColumnRenamed(
        "name", "suggestion"
    )
    return lookup(queries, best_matches, ["scope", "text"]).drop("text")
