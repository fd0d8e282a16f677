"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Identical texts are deduplicated to the earliest document. Later copies match it in full.
2. Every compact window is linked to the earliest window in the corpus with the same signature. A
   passage shared by a million documents produces a million links instead of all pairs.
3. An interval join across the hash functions finds passages with enough links to the same position
   in the same source. These candidates are verified by Jaccard similarity.
4. Links can point to different sources when parts of a passage appear earlier than the whole. Any
   passage with enough collisions, regardless of source, is therefore a suspect. Suspects go through
   an exact join: on a hash of all their tokens for exact duplicates, and on their rarest tokens
   (prefix filtering) for near duplicates.

All exact duplicates are found, as are all near duplicates with enough collisions with their source.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    base64,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from batchbook.llm.compact_windows import (
    PassageMatchConfig,
    find_covered_ranges,
    cut_out,
    iter_window_signatures,
    verify,
)
from batchbook.llm.frames import (
    pack_columns,
    make_text_udf,
    materialize_and_clean_shuffle,
    unpack_columns,
)
from batchbook.llm.prefix_filter import (
    TOKEN_STATS_DTYPE,
    flatten_binary_column,
    match_entries,
    apply_prefix_filter,
    compute_token_stats,
    merge_token_stats,
)
from batchbook.llm.words import splitmix64, chunk_by_weight
from batchbook.operators.joins import (
    PARTNERS_PER_TILE,
    lookup,
    not_null,
    salted_lookup,
    union_all,
)
from batchbook.sizing import get_shuffle_partitions

# Bytes of text whose trees are built in a single batch.
BYTES_PER_BATCH = 2**21

# Target records per partition. Windows and suspect tokens are shuffled as packed binary blocks.
RECORDS_PER_PART = 2**18
TYPICAL_WORD_BYTES = 6

# Signatures that are frequent in a sample of the documents are salted to avoid skew. The sample
# does not affect the results.
SAMPLED_SHARE = 1 / 50
HOT_FROM = 4
MOST_HOT_SIGNATURES = 100_000

# A window's pivot and the offsets back to its first and last passage are bit-packed into one long.
FIELD_BITS = 16

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

WINDOW_DTYPE = np.dtype([("signature", "i8"), ("doc_id", "i8"), ("place", "i8")])
BLOCK_SCHEMA = "part long, block binary"
LINK_FIELDS = ("doc_id", "place", "source_id", "source_place")
CANDIDATE_SCHEMA = "doc_id long, source_id long, shift long, first long, last long"
VERIFIED_TYPE = """struct<
    matches array<struct<first_word long, end_word long, source_id long, similarity double>>,
    stretches array<struct<first long, tokens binary, reach binary, is_open binary>>>"""
PREFIX_FILTER_SCHEMA = """doc_id long, first long, reach binary, tokens binary,
    wholes array<struct<first_word long, end_word long, hash long>>,
    entries array<struct<
        token long, size long, is_source boolean, offset long, count long, hash long>>"""
MATCH_SCHEMA = (
    "hash long, first_word long, end_word long, source_id long, similarity double"
)
MATCH_FIELDS = ("first_word", "end_word", "source_id", "similarity")
PASSAGES_TYPE = (
    "array<struct<start long, end long, source_ids array<long>, similarity double>>"
)


def remove_repeated_passages(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove from each ``text`` the passages that also appear in an earlier document.

    Adds or replaces ``n_removed_words`` and ``passages``. The latter lists each removed span's
    start and end in code points of the original text, its ``source_ids`` and its minimum
    ``similarity``. Words are compared as in `split_words`. Repeats within a document are kept.

    Documents are ordered by integer ``doc_id``, nulls last. Different texts with the same id are
    treated as separate documents, ordered by hash. All rows and their other columns are preserved.
    Duplicate rows count as one document. Null and short texts are unchanged, and empty input
    produces empty output.
    """
    sorted_matches = sort_array(collect_list(struct(*MATCH_FIELDS)))
    matches_by_doc = (
        _find_matches(docs, rules)
        .groupBy("document")
        .agg(sorted_matches.alias("matches"))
    )

    text = col("row")["text"]
    keyed_docs = pack_columns(
        docs, document=_document_key(_text_digest()), serial=col("doc_id")
    )
    remove_passages_udf = make_text_udf(
        cut_out, f"struct<text string, n_words long, passages {PASSAGES_TYPE}>"
    )
    edited_docs = salted_lookup(
        keyed_docs, matches_by_doc, ["document"], "left", ["serial"]
    ).withColumn(
        "cut", remove_passages_udf(when(col("matches").isNotNull(), text), "matches")
    )
    return unpack_columns(
        edited_docs,
        text=coalesce("cut.text", text),
        n_removed_words=coalesce("cut.n_words", lit(0)),
        passages=coalesce("cut.passages", array().cast(PASSAGES_TYPE)),
    )


def find_repeated_passages(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return one row per passage that matches an earlier document.

    The columns are ``doc_id``, ``first_word``, ``end_word``, ``source_id`` and ``similarity``.
    Word offsets are zero-based, the end is exclusive, and matches may overlap.
    """
    return _find_matches(docs, rules).select("doc_id", *MATCH_FIELDS)


def _text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return unhex(left(sha2(col("text").cast("binary"), 256), lit(32))).alias("digest")


def _document_key(digest: Column) -> Column:
    return concat_ws(":", col("doc_id").cast("long"), base64(digest)).alias("document")


def _find_matches(docs: DataFrame, rules: PassageMatchConfig) -> DataFrame:
    """Find the matches for each ``document``, using document ranks as ids during the search."""
    if not (
        0 < rules.width < 2**FIELD_BITS and 0 < rules.min_collisions <= rules.n_hashes
    ):
        raise ValueError(f"no passages can be found under {rules}")
    hashed_docs = not_null(docs, "text").select(
        col("doc_id").cast("long"), _text_digest(), "text"
    )
    ranked_docs = materialize_and_clean_shuffle(
        materialize_and_clean_shuffle(hashed_docs.select("doc_id", "digest").distinct())
        .orderBy(asc_nulls_last("doc_id"), "digest")
        .withColumn("rank", monotonically_increasing_id())
    )
    earliest_by_digest = ranked_docs.groupBy("digest").agg(
        F.min("rank").alias("doc_id"), (F.count("*") > 1).alias("has_copies")
    )
    texts = (
        hashed_docs.drop("doc_id")
        .dropDuplicates(["digest"])
        .join(earliest_by_digest, "digest")
    )
    texts = materialize_and_clean_shuffle(
        texts.withColumn("n_bytes", octet_length("text"))
    )
    matches = _match_distinct_texts(texts.select("doc_id", "text", "n_bytes"), rules)
    matches = materialize_and_clean_shuffle(
        matches.unionByName(_match_exact_duplicates(ranked_docs, texts, rules))
    )

    ranked_matches = matches.withColumnsRenamed(
        {"doc_id": "rank", "source_id": "source_rank"}
    )
    source_ids = ranked_docs.selectExpr("rank AS source_rank", "doc_id AS source_id")
    doc_keys = ranked_docs.select("rank", "doc_id", _document_key(col("digest")))
    return salted_lookup(
        ranked_matches, source_ids, ["source_rank"], "inner", ["rank"]
    ).join(doc_keys, "rank")


def _match_exact_duplicates(
    ranked_docs: DataFrame, texts: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("end_word")
    originals = materialize_and_clean_shuffle(
        texts.where("has_copies").select(
            "digest", col("doc_id").alias("source_id"), n_words
        )
    ).where(col("end_word") >= rules.passage_words)
    return (
        salted_lookup(ranked_docs, originals, ["digest"], "inner", ["rank"])
        .where(col("source_id") < col("rank"))
        .withColumns(
            {"doc_id": col("rank"), "first_word": lit(0), "similarity": lit(1.0)}
        )
        .select("doc_id", *MATCH_FIELDS)
    )


def _match_distinct_texts(texts: DataFrame, rules: PassageMatchConfig) -> DataFrame:
    candidates = materialize_and_clean_shuffle(
        _map_groups(
            _links(texts, rules),
            "doc_id",
            partial(_generate_candidates, rules=rules),
            CANDIDATE_SCHEMA,
        )
    )
    verified = materialize_and_clean_shuffle(
        _verify_candidates(candidates, texts, rules)
    )
    filtered_segments = materialize_and_clean_shuffle(
        _prefix_filter_segments(verified.select("doc_id", inline("stretches")), rules)
    )
    match_dfs = [
        verified.select("doc_id", inline("matches")),
        _find_exact_suspect_matches(filtered_segments),
    ]
    # A similarity of 1 means exact duplicates only. Skip the set similarity join in that case,
    # because rotated phrases can also have equal token sets.
    if rules.similarity < 1:
        match_dfs.append(_find_near_suspect_matches(filtered_segments, rules))
    return union_all(*match_dfs)


def _map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[list]],
    schema: str,
    order: Iterable[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups. Expects small groups and a long-typed key."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def iter_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        buffered, buffered_key = [], None
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffered and buffered_key != keys[-1]):
                yield [*buffered, batch.slice(0, last_group_start)]
                buffered = []
            buffered = [*buffered, batch.slice(last_group_start)]
            buffered_key = keys[-1]
        if buffered:
            yield buffered

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_batches in iter_complete_groups(batches):
            for columns in func(pa.Table.from_batches(group_batches)):
                yield pa.record_batch(columns, schema=arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(process_partition, schema)
    )


def _pack_partition_blocks(records: np.ndarray, partition_ids: np.ndarray) -> pa.Table:
    """Return one row per partition, with its records packed into a binary block."""
    order = np.argsort(partition_ids)
    unique_ids, starts = np.unique(partition_ids[order], return_index=True)
    offsets = (np.append(starts, len(partition_ids)) * records.itemsize).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    blocks = pa.Array.from_buffers(pa.binary(), len(unique_ids), buffers)
    return pa.table({"part": unique_ids.astype(np.int64), "block": blocks})


def _iter_compact_windows(
    batches: Iterator[pa.RecordBatch], rules: PassageMatchConfig
) -> Iterator[np.ndarray]:
    """Yield the compact windows that contain a passage, given batches of ids and texts."""
    for batch in batches:
        for chunk in chunk_by_weight(
            pc.binary_length(batch[1]).to_numpy(), BYTES_PER_BATCH
        ):
            doc_ids = batch[0][chunk].to_numpy()
            texts = batch[1][chunk].to_pylist()
            field_arrays = zip(*iter_window_signatures(texts, rules))
            signature, text_index, pivot, first, last = map(
                np.concatenate, field_arrays
            )
            position = (
                pivot << FIELD_BITS | pivot - first
            ) << FIELD_BITS | pivot - last
            yield np.rec.fromarrays(
                [signature.view(np.int64), doc_ids[text_index], position], WINDOW_DTYPE
            )


def _find_hot_signatures(
    binary_texts: DataFrame, rules: PassageMatchConfig
) -> np.ndarray:
    """Return up to `MOST_HOT_SIGNATURES` frequent signatures from a sample, sorted ascending."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in _iter_compact_windows(batches, rules):
            yield pa.record_batch({"signature": windows["signature"].copy()})

    sampled = binary_texts.sample(SAMPLED_SHARE, seed=0).mapInArrow(
        compute_signatures, "signature long"
    )
    frequent = sampled.groupBy("signature").count().where(col("count") >= HOT_FROM)
    top_signatures = frequent.orderBy(desc("count")).limit(MOST_HOT_SIGNATURES)
    return np.sort(top_signatures.toArrow()["signature"].to_numpy())


def _links(texts: DataFrame, rules: PassageMatchConfig) -> DataFrame:
    """Link each window whose signature occurs in multiple documents to the earliest such window.

    Windows are hash-partitioned by signature. Hot signatures are salted across all partitions, and
    a second aggregation picks the earliest window from the per-partition results.
    """
    binary_texts = texts.select("doc_id", col("text").cast("binary"))
    hot_signatures = texts.sparkSession.sparkContext.broadcast(
        _find_hot_signatures(binary_texts, rules)
    )
    n_words = (texts.agg(F.sum("n_bytes")).first()[0] or 0) // TYPICAL_WORD_BYTES
    n_partitions = (
        2 * n_words * rules.n_hashes // (rules.width + 1) // RECORDS_PER_PART + 1
    )

    def is_hot(signatures: np.ndarray) -> np.ndarray:
        return (
            np.append(hot_signatures.value, 0)[
                np.searchsorted(hot_signatures.value, signatures)
            ]
            == signatures
        )

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in _iter_compact_windows(batches, rules):
            salt = is_hot(windows["signature"]) * (windows["doc_id"] + windows["place"])
            partition_ids = (
                splitmix64((windows["signature"] + salt).view(np.uint64)) % n_partitions
            )
            yield from _pack_partition_blocks(windows, partition_ids).to_batches()

    def link_windows(blocks: pa.Table) -> pa.Table:
        windows = flatten_binary_column(blocks["block"], WINDOW_DTYPE)[0]
        windows = windows.take(np.argsort(windows["signature"]))
        signature, doc_id, position = (
            windows[name].copy() for name in WINDOW_DTYPE.names
        )
        group_starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
        group_sizes = np.diff(group_starts, append=len(windows))
        source_id = np.minimum.reduceat(doc_id, group_starts).repeat(group_sizes)
        masked_position = np.where(doc_id == source_id, position, position.max())
        source_position = np.minimum.reduceat(masked_position, group_starts).repeat(
            group_sizes
        )
        is_shared = (
            np.maximum.reduceat(doc_id, group_starts).repeat(group_sizes) > source_id
        )
        is_salted = is_hot(signature)
        columns = [
            doc_id,
            position,
            source_id,
            source_position,
            pa.array(signature, mask=~is_salted),
        ]
        return pa.table(columns, [*LINK_FIELDS, "hot"]).filter(is_shared | is_salted)

    schema = ", ".join(f"{name} long" for name in (*LINK_FIELDS, "hot"))
    partition_links = materialize_and_clean_shuffle(
        binary_texts.mapInArrow(partition_windows, BLOCK_SCHEMA)
        .groupBy("part")
        .applyInArrow(link_windows, schema)
    )
    source = struct("source_id", "source_place")
    earliest_hot_sources = (
        not_null(partition_links, "hot")
        .groupBy("hot")
        .agg(F.min(source).alias("earliest"), F.max("doc_id").alias("latest_id"))
        .where(col("earliest.source_id") < col("latest_id"))
    )
    return (
        partition_links.join(
            broadcast(materialize_and_clean_shuffle(earliest_hot_sources)),
            "hot",
            "left",
        )
        .where(col("hot").isNull() | col("earliest").isNotNull())
        .select("doc_id", "place", coalesce("earliest", source).alias("source"))
        .select("doc_id", "place", "source.*")
    )


def _unpack_window_positions(
    place: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each window's pivot and the start positions of its first and last passage."""
    pivot = place >> 2 * FIELD_BITS
    return (
        pivot,
        pivot - (place >> FIELD_BITS) % 2**FIELD_BITS,
        pivot - place % 2**FIELD_BITS,
    )


def _generate_candidates(links: pa.Table, rules: PassageMatchConfig) -> Iterator[list]:
    """Run an interval join on the links of a batch of documents. Yield candidates, then suspects.

    A candidate's passages collide with the source's passages at an offset of ``shift`` tokens.
    """
    doc_id, position, source_id, source_position = (
        column.to_numpy() for column in links.columns
    )
    pivot, first, last = _unpack_window_positions(position)
    source_pivot, source_first, source_last = _unpack_window_positions(source_position)
    shift = source_pivot - pivot
    start = np.maximum(first, source_first - shift)
    end = np.minimum(last, source_last - shift)
    is_collision = (source_id != doc_id) & (start <= end)
    keys = [key[is_collision] for key in (doc_id, source_id, shift)]
    yield find_covered_ranges(
        keys, start[is_collision], end[is_collision], rules.min_collisions
    )

    suspect_doc_ids, first, last = find_covered_ranges(
        [doc_id], first, last, rules.min_collisions
    )
    null_column = pa.nulls(len(suspect_doc_ids), pa.int64())
    yield [suspect_doc_ids, null_column, null_column, first, last]


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Slice each candidate's tokens from its source, then run `verify` on each document."""
    tokenize_udf = make_text_udf(
        lambda text: rules.tokens(text).astype(np.uint32).tobytes(), "binary"
    )
    sources = (
        texts.withColumnRenamed("doc_id", "source_id")
        .join(candidates.select("source_id").distinct(), "source_id", "left_semi")
        .select("source_id", tokenize_udf("text").alias("source_tokens"))
    )
    start = col("first") + col("shift")
    n_tokens = col("last") - col("first") + rules.width
    candidates_by_doc = (
        salted_lookup(
            not_null(candidates, "source_id"),
            sources,
            ["source_id"],
            "inner",
            ["doc_id"],
        )
        .withColumn(
            "source_tokens", substr("source_tokens", 4 * start + 1, 4 * n_tokens)
        )
        .unionByName(
            candidates.where(col("source_id").isNull()), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            collect_list(struct("first", "last", "source_id", "source_tokens")).alias(
                "leads"
            )
        )
    )
    outcome = make_text_udf(partial(verify, rules=rules), VERIFIED_TYPE)(
        "text", "leads"
    ).alias("outcome")
    return (
        texts.join(candidates_by_doc, "doc_id")
        .select("doc_id", outcome)
        .select("doc_id", "outcome.*")
    )


def _prefix_filter_segments(
    segments: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Compute token frequencies over the suspect segments and pass them to `apply_prefix_filter`.

    Counts are pre-aggregated, so even a hot token shuffles only one record per partition.
    """
    n_tokens = segments.agg(F.sum(length("is_open") + rules.width - 1)).first()[0] or 0
    n_partitions = n_tokens // RECORDS_PER_PART + 1
    partitioned = segments.withColumn(
        "part", pmod(xxhash64("doc_id", "first"), lit(n_partitions))
    )

    def compute_partial_stats(partition: pa.Table) -> pa.Table:
        stats = compute_token_stats(partition, rules)
        return _pack_partition_blocks(stats, (stats["token"] >> 16) % n_partitions)

    def merge_partial_stats(blocks: pa.Table) -> pa.Table:
        global_stats = merge_token_stats(
            flatten_binary_column(blocks["block"], TOKEN_STATS_DTYPE)[0]
        )
        return _pack_partition_blocks(global_stats, global_stats["part"])

    def filter_partition(partition: pa.Table) -> pa.Table:
        global_stats = flatten_binary_column(
            partition["block"].drop_null(), TOKEN_STATS_DTYPE
        )[0]
        return apply_prefix_filter(
            partition.filter(partition["block"].is_null()), global_stats, rules
        )

    partial_stats = partitioned.groupBy("part").applyInArrow(
        compute_partial_stats, BLOCK_SCHEMA
    )
    global_stats = materialize_and_clean_shuffle(
        partial_stats.groupBy("part").applyInArrow(merge_partial_stats, BLOCK_SCHEMA)
    )
    return (
        partitioned.unionByName(global_stats, allowMissingColumns=True)
        .groupBy("part")
        .applyInArrow(filter_partition, PREFIX_FILTER_SCHEMA)
        .where(size("wholes") + size("entries") > 0)
    )


def _find_near_suspect_matches(
    filtered_segments: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Compare each unresolved passage with the earlier suspects that share a prefix token.

    Identical entries are deduplicated to the earliest on the source side and the latest on the
    probe side. To limit skew, both sides of a frequent token are split into tiles, and each pair of
    tiles is compared in one group.
    """
    join_keys = ["token", "size"]
    n_tiles = ceil(F.count("*") / PARTNERS_PER_TILE)
    offset = col("offset")
    count = col("count")
    is_source = col("is_source")
    entries = materialize_and_clean_shuffle(
        filtered_segments.select("doc_id", "first", inline("entries"))
    )
    position = struct("doc_id", "first", "offset", "count")
    distinct_entries = materialize_and_clean_shuffle(
        entries.groupBy(*join_keys, "is_source", "hash")
        .agg(when(is_source, F.min(position)).otherwise(F.max(position)).alias("place"))
        .select(*join_keys, "is_source", "hash", "place.*")
    )
    sources = distinct_entries.where(is_source)
    probes = distinct_entries.where(~is_source)
    probes = probes.withColumnRenamed("size", "most")
    source_stats = sources.groupBy(*join_keys).agg(
        n_tiles.alias("n_down"), F.min("doc_id").alias("low")
    )
    probes = materialize_and_clean_shuffle(
        salted_lookup(probes, source_stats, ["token"], "inner", ["doc_id"])
        .where((col("size") <= col("most")) & (col("low") < col("doc_id")))
        .drop("most", "low")
    )
    probe_stats = probes.groupBy(*join_keys, "n_down").agg(
        n_tiles.alias("n_across"), F.max("doc_id").alias("high")
    )
    combined_entries = salted_lookup(
        probes.drop("n_down").unionByName(sources),
        probe_stats,
        join_keys,
        "inner",
        ["doc_id"],
    )

    def explode_tile_ids(n_tiles_col: str, is_partitioned: Column) -> Column:
        hashed_tile = array(pmod(xxhash64("doc_id", "first"), n_tiles_col))
        return explode(
            when(is_partitioned, hashed_tile).otherwise(
                sequence(lit(0), col(n_tiles_col) - 1)
            )
        )

    pruned_entries = combined_entries.where(~is_source | (col("doc_id") < col("high")))
    segment_tokens = filtered_segments.select("doc_id", "first", "tokens", "reach")
    tiled_entries = (
        lookup(pruned_entries, segment_tokens, ["doc_id", "first"], "inner")
        .withColumn(
            "tokens", substr("tokens", 4 * offset + 1, 4 * (count + rules.width - 1))
        )
        .withColumn("reach", substr("reach", 4 * offset + 1, 4 * count))
        .withColumn("down", explode_tile_ids("n_down", is_source))
        .withColumn("across", explode_tile_ids("n_across", ~is_source))
        .withColumn("tile", xxhash64(*join_keys, "down", "across"))
        .select("tile", "doc_id", "is_source", "hash", "tokens", "reach")
    )
    sort_cols = ["doc_id", "is_source", "hash"]
    matches = materialize_and_clean_shuffle(
        _map_groups(
            tiled_entries,
            "tile",
            partial(match_entries, rules=rules),
            MATCH_SCHEMA,
            sort_cols,
        )
        .groupBy("hash", "first_word", "end_word")
        .agg(F.min(struct("source_id", "similarity")).alias("earliest"))
        .select("hash", "first_word", "end_word", "earliest.*")
    )
    absolute_offsets = {
        name: col("first") + offset + col(name) for name in ("first_word", "end_word")
    }
    return (
        salted_lookup(entries.where(~is_source), matches, ["hash"], "inner", ["doc_id"])
        .where(col("source_id") < col("doc_id"))
        .withColumns(absolute_offsets)
        .select("doc_id", *MATCH_FIELDS)
        .distinct()
    )


def _find_exact_suspect_matches(filtered_segments: DataFrame) -> DataFrame:
    passages = filtered_segments.select("doc_id", inline("wholes"))
    sources = (
        passages.groupBy("hash")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("latest_id"))
        .where(col("source_id") < col("latest_id"))
    )
    return (
        salted_lookup(passages, sources, ["hash"], "inner", ["doc_id", "first_word"])
        .where(col("source_id") < col("doc_id"))
        .select(
            "doc_id",
            "first_word",
            "end_word",
            "source_id",
            lit(1.0).alias("similarity"),
        )
    )
