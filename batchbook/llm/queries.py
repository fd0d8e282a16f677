"""Entry points that run each operator on a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    sha2,
    size,
    transform,
    when,
)

from batchbook.llm.alignment import TokenizerPair, align_tokens, with_link_support
from batchbook.llm.bpe import Tokenizer
from batchbook.llm.exact_search import (
    build_approximation_file,
    to_fixed_point,
    search_top_k,
)
from batchbook.llm.frames import read_corpus
from batchbook.llm.mixing import mix_sources
from batchbook.llm.neighbours import build_index, search
from batchbook.llm.quality import classify_quality
from batchbook.llm.secret_scan import BASE_RULES, scan_secrets
from batchbook.llm.simhash import find_near_duplicate_groups
from batchbook.llm.substrings import remove_repeated_passages
from batchbook.llm.surrogates import pseudonymize

# Assigned to the sources in order of source name.
SOURCE_WEIGHTS = (1, 2, 3)

SURROGATE_KEY_CONF = "spark.batchbook.surrogates.secret"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. The default is public and only suitable for testing."""
    return spark.conf.get(SURROGATE_KEY_CONF, "public key for trial runs")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, learned without ground-truth labels."""
    return classify_quality(_read_document_texts(spark, data_dir)).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        texts = transform(
            spans, lambda span: concat_ws(":", *[span[name] for name in fields])
        )
        return array_join(texts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mix."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "source")
    sampled_words = (col("copies") * col("size")).alias("taken")
    mixed = mix_sources(docs, SOURCE_WEIGHTS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(_read_document_texts(spark, data_dir))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and list the replacements."""
    replaced = pseudonymize(
        _read_document_texts(spark, data_dir),
        get_surrogate_key(spark),
        report="replacements",
    )
    return replaced.withColumn("n_replaced", size("replacements").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner products of each one with ``vec_id % 20 == 0``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search(build_index(vectors), vectors.where(col("vec_id") % 20 == 0), k=20)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_document_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = _read_document_texts(spark, data_dir).withColumn(
        "both", Tokenizer(spark).round_trip("text")
    )
    serialized_ids = array_join(col("both.ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        size("both.ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 inner products of every 20th embedding, after quantizing to 1/64."""
    vectors = to_fixed_point(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), scale=64
    )
    return search_top_k(
        build_approximation_file(vectors), vectors.where(col("vec_id") % 20 == 0), k=20
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' tokens in each document and report how frequent the links are."""
    count_columns = ["n_a", "n_b", "n_groups", "n_links"]
    fields = [*count_columns, "groups", "id_pairs"]
    aligned = align_tokens(
        _read_document_texts(spark, data_dir), TokenizerPair(spark), fields
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    digests = aligned.select(
        "doc_id", *count_columns, "id_pairs", digest.alias("groups_sha256")
    )
    return with_link_support(digests).select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )
