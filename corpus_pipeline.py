"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input directory.
All stages accept full texts of any length, pass other columns through, and return an empty
table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from batchbook.llm.bpe import Tokenizer, encode_documents
from batchbook.llm.frames import (
    prepare_for_text_processing,
    materialize_and_clean_shuffle,
)
from batchbook.llm.mixing import build_mixed_corpus
from batchbook.llm.quality import drop_low_quality
from batchbook.llm.queries import SOURCE_WEIGHTS, get_surrogate_key
from batchbook.llm.simhash import drop_near_duplicates
from batchbook.llm.surrogates import pseudonymize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on weak labels from the same corpus.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(prepare_for_text_processing(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster, dropping any duplicate rows of it."""
    return drop_near_duplicates(
        prepare_for_text_processing(docs), shingle_words=3, max_distance=3
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` if the column is present.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    pseudonymized = pseudonymize(
        prepare_for_text_processing(docs), get_surrogate_key(spark)
    )
    if "n_chars" not in docs.columns:
        return pseudonymized
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return pseudonymized.withColumn("n_chars", coalesce(n_chars, "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the words.

    A null source is treated as a separate source, and a null text counts as zero words.
    """
    return build_mixed_corpus(prepare_for_text_processing(docs), SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and flag whether they decode to the original text.

    All rows are kept. Null and empty texts have no tokens.
    """
    return encode_documents(
        prepare_for_text_processing(docs), Tokenizer(spark), verify=True
    ).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
