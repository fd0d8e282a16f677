"""Replace PII with realistic surrogates, consistently across a corpus, in Spark SQL.

Unlike masking, surrogates keep the text readable for training. Each entity maps to one surrogate
regardless of location or formatting, distinct entities get distinct surrogates, and no surrogate is
itself an entity in the corpus. The last rule has two exceptions, both of which use a keyed
permutation: known given names (within the same gender and script), and numbers whose format has no
unused values left.

Numbers always keep their width. Names, email addresses and street addresses grow by a syllable or a
letter after every eight collisions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from batchbook.llm import entities
from batchbook.llm.entities import (
    KNOWN_GIVEN_NAMES,
    NAME_ENTITY_TYPE,
    CANDIDATE_MENTION_PATTERN,
    SurrogateSampler,
    dispatch_by_entity_type,
)
from batchbook.llm.frames import (
    empty_if_null,
    pack_columns,
    materialize_and_clean_shuffle,
    unpack_columns,
)
from batchbook.llm.people import extract_name_candidates, detect_person_names
from batchbook.operators.joins import lookup, salted_lookup, union_all
from batchbook.sources.scratch import materialize

# Sampling attempts made in each pass for the identities that have no surrogate yet.
ATTEMPTS_BY_PASS = (range(1), range(1, 8), range(8, 32), range(32, 96))

# Approximate size of the groups within which the numbers of an exhausted format are permuted.
PERMUTATION_GROUP_SIZE = 4_096


def pseudonymize(docs: DataFrame, key: str, report: str | None = None) -> DataFrame:
    """Replace PII throughout each ``text`` with surrogates.

    Detects email, IP, MAC and street addresses; phone, card, bank account and social security
    numbers; and the names accepted by `detect_person_names`. Each word of a detected name is
    replaced wherever it appears capitalized in that document.

    All rows are preserved, including duplicates, with their other columns unchanged. Texts that are
    null, empty or free of PII are unchanged, and empty input produces empty output.

    Args:
        docs: DataFrame with a ``text`` column and any other columns.
        key: Secret used to generate surrogates. Anyone who has it can test guesses of the
            original values.
        report: Name of a column to add or replace, listing the ``kind`` and ``surrogate`` of each
            replacement in order.
    """
    # Detection costs far more than storage, so scan the corpus once and materialize the result.
    scanned_docs = materialize(_scan_documents(docs))
    flagged_docs = scanned_docs.where("is_suspect")
    detected_people = detect_person_names(
        scanned_docs.select("row_id", "row.text", "runs")
    )
    candidate_mentions = materialize(_identify_mentions(flagged_docs))
    names = detected_people.names.withColumnRenamed("word", "identity")
    is_name = col("kind") == NAME_ENTITY_TYPE.name
    name_mentions = candidate_mentions.where(is_name).join(
        names, ["row_id", "identity"], "left_semi"
    )
    mentions = materialize_and_clean_shuffle(
        candidate_mentions.where(~is_name).unionByName(name_mentions)
    )
    surrogates = assign_surrogates(mentions, detected_people.genders, key)

    formatted_surrogate = dispatch_by_entity_type(
        col("kind"),
        lambda entity_type: entity_type.dress(col("mention"), col("surrogate")),
    )
    edits = (
        salted_lookup(mentions, surrogates, ["kind", "identity"], "inner", ["row_id"])
        .select(
            "row_id",
            struct("ordinal", "kind", formatted_surrogate.alias("surrogate")).alias(
                "edit"
            ),
        )
        .groupBy("row_id")
        .agg(sort_array(collect_list("edit")).alias("edits"))
    )
    edited_docs = (
        flagged_docs.join(edits, "row_id", "left")
        .withColumn(
            "pieces", when(col("edits").isNotNull(), _extract_candidate_mentions())
        )
        .withColumn("row", col("row").withField("text", _apply_edits()))
        .select("row", coalesce("edits", array()).alias("edits"))
    )
    result = edited_docs.union(
        scanned_docs.where(~col("is_suspect")).select("row", array())
    )
    replacements = transform("edits", lambda edit: edit.dropFields("ordinal"))
    return unpack_columns(result, **({report: replacements} if report else {}))


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Pack each row and add a ``row_id``, capitalized word ``runs`` and a flag for possible PII."""
    text = empty_if_null("text")
    return (
        pack_columns(
            docs,
            runs=extract_name_candidates(text),
            is_suspect=entities.has_structured_pii(text),
        )
        .withColumn("is_suspect", col("is_suspect") | (size("runs") > 0))
        .withColumn("row_id", monotonically_increasing_id())
    )


def _extract_candidate_mentions() -> Column:
    return regexp_extract_all("row.text", lit(CANDIDATE_MENTION_PATTERN), 0)


def _identify_mentions(scanned_docs: DataFrame) -> DataFrame:
    """Return each candidate ``mention`` with its per-row ``ordinal``, ``kind`` and ``identity``."""
    identity = dispatch_by_entity_type(
        col("kind"), lambda entity_type: entity_type.identity(col("mention"))
    )
    return (
        scanned_docs.select(
            "row_id",
            posexplode(_extract_candidate_mentions()).alias("ordinal", "mention"),
        )
        .withColumn(
            "kind",
            explode(array_compact(array(entities.classify_mention(col("mention"))))),
        )
        .withColumn("identity", identity)
    )


def _apply_edits() -> Column:
    """Rebuild the row's text with its ``edits`` applied to the candidate mentions in ``pieces``."""
    mentions, edits = col("pieces"), col("edits")
    unedited_ordinals = array_except(
        sequence(lit(0), size(mentions) - 1), edits["ordinal"]
    )
    texts = concat(
        transform(unedited_ordinals, lambda ordinal: mentions[ordinal]),
        edits["surrogate"],
    )
    indexed_texts = zip_with(
        concat(unedited_ordinals, edits["ordinal"]),
        texts,
        lambda ordinal, text: struct(ordinal, text.alias("text")),
    )
    gaps = split("row.text", CANDIDATE_MENTION_PATTERN)
    output_mentions = sort_array(indexed_texts)["text"]
    interleaved = zip_with(
        gaps, output_mentions, lambda gap, mention: concat_ws("", gap, mention)
    )
    return when(edits.isNull(), col("row.text")).otherwise(array_join(interleaved, ""))


def assign_surrogates(mentions: DataFrame, genders: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each (``kind``, ``identity``) pair.

    Each pass samples candidates for the unassigned identities and rejects those that are already
    assigned or occur in the corpus. A candidate sampled by several identities goes to the earliest
    attempt, and each identity keeps its first remaining candidate. Identities still unassigned
    after the last pass fall back to a permutation of the identities with the same format.
    """
    gender_lookup = genders.select(col("word").alias("identity"), "gender")
    identities = materialize_and_clean_shuffle(
        mentions.select("kind", "identity")
        .distinct()
        .join(gender_lookup, "identity", "left")
    )
    mapped_name = try_element_at(
        entities.build_given_name_mapping(key.encode()), "identity"
    )
    assigned_dfs = [
        identities.where(mapped_name.isNotNull())
        .withColumn("surrogate", mapped_name)
        .drop("gender")
    ]
    unassigned = identities.where(mapped_name.isNull())
    originals = identities.select(col("identity").alias("surrogate"))
    is_given_name = col("surrogate").isin([name.lower() for name in KNOWN_GIVEN_NAMES])
    sampler = SurrogateSampler(
        key.encode(), col("identity"), col("attempt"), col("gender")
    )
    candidate = dispatch_by_entity_type(
        col("kind"), lambda entity_type: entity_type.surrogate(sampler)
    )

    for attempts in ATTEMPTS_BY_PASS:
        used_values = union_all(
            originals, *[df.select("surrogate") for df in assigned_dfs]
        )
        identity_attempts = unassigned.withColumn("attempt", _explode_range(attempts))
        new_assignments = (
            materialize(identity_attempts.withColumn("surrogate", candidate))
            .where(col("gender").isNotNull() | ~is_given_name)
            .groupBy("surrogate")
            .agg(F.min(struct("attempt", "kind", "identity")).alias("draw"))
            .join(used_values, "surrogate", "left_anti")
            .groupBy("draw.kind", "draw.identity")
            .agg(min_by("surrogate", "draw.attempt").alias("surrogate"))
        )
        assigned_dfs.append(materialize_and_clean_shuffle(new_assignments))
        unassigned = materialize_and_clean_shuffle(
            unassigned.join(assigned_dfs[-1], ["kind", "identity"], "left_anti")
        )
        if unassigned.isEmpty():
            return union_all(*assigned_dfs)
    return union_all(
        *assigned_dfs,
        materialize_and_clean_shuffle(
            _assign_by_permutation(unassigned, identities, key.encode())
        ),
    )


def _assign_by_permutation(
    unassigned: DataFrame, identities: DataFrame, key: bytes
) -> DataFrame:
    """Map each unassigned identity to its successor in a keyed permutation within its format."""
    format_key = concat_ws(":", "kind", regexp_replace("identity", r"\d", "0")).alias(
        "form"
    )
    same_format_identities = lookup(
        identities.select("*", format_key),
        unassigned.select(format_key).distinct(),
        ["form"],
        "inner",
    )
    group_counts = same_format_identities.groupBy("form").agg(
        ceil(count("*") / PERMUTATION_GROUP_SIZE).alias("n_rings")
    )
    sort_key = SurrogateSampler(key, col("identity"), lit(-1), col("gender")).seed(
        col("identity")
    )
    group_window = Window.partitionBy(
        "form", pmod(xxhash64(sort_key), "n_rings")
    ).orderBy(sort_key)
    successor = coalesce(
        lead("identity").over(group_window), first("identity").over(group_window)
    )
    maps_to_self = col("surrogate") == col("identity")
    exhausted_error = raise_error(
        concat(lit("no surrogate is left of the kind "), "kind")
    )
    return (
        lookup(same_format_identities, group_counts, ["form"], "inner")
        .select("kind", "identity", successor.alias("surrogate"))
        .join(unassigned, ["kind", "identity"], "left_semi")
        .withColumn(
            "surrogate", when(maps_to_self, exhausted_error).otherwise(col("surrogate"))
        )
    )


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]), lit(numbers[-1])))
