"""Render DataFrames of conversation turns as training texts with loss masks."""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    floor,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from batchbook.llm.frames import empty_if_null
from batchbook.llm.template_compiler import ChatTemplate, unescape
from batchbook.operators.joins import HotKeys, lookup
from batchbook.operators.sequences import compute_group_sizes, position, scan
from batchbook.sources.scratch import materialize

TAGGED_TEMPLATE_SOURCE = r"""
{%- for message in messages -%}
    {{ '<turn>' ~ message.role ~ '<says>' }}
    {%- if message.role == trained_role -%}
        {% generation %}{{ message.text }}{% endgeneration %}
    {%- else -%}
        {{ message.text }}
    {%- endif -%}
    {{ '</turn>\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ '<turn>' ~ trained_role ~ '<says>' }}{% endif -%}
"""
TAGS = ("<turn>", "<says>", "</turn>")
TAGGED_TURN_PATTERN = re.compile("<turn>(.*?)<says>(.*?)</turn>\n", re.DOTALL)

SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(SPAN_TYPE)})


def build_tagged_template(
    trained_role: str = "assistant", add_generation_prompt: bool = False
) -> ChatTemplate:
    """Build the default ``<turn>role<says>text</turn>`` template, parsed by `parse_tagged_text`."""
    return ChatTemplate(
        TAGGED_TEMPLATE_SOURCE,
        TAGS,
        trained_role=trained_role,
        add_generation_prompt=add_generation_prompt,
    )


def parse_tagged_text(text: str) -> list[tuple[str, str]]:
    """Parse text rendered by the default template into (role, text) pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in TAGGED_TURN_PATTERN.findall(text)
    ]


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int = 1_000
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part`` (zero-based), ``n_parts``, ``text`` and ``loss_spans``, the code
    point ranges of the part's text that fall inside generation blocks. A conversation with more
    than ``turns_per_part`` turns is split into parts that are rendered by separate tasks.
    Concatenating the parts in order gives the full text.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows count as
    separate turns. Null roles and texts become empty strings, and rows with a null ``conv_id``
    form a single conversation.
    """
    turns_df = turns_df.select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
    )
    rendered = _render_template(
        template, col("messages"), col("part") * turns_per_part, col("n_rows")
    )
    return (
        _split_conversations(turns_df, turns_per_part)
        .select("conv_id", "part", "n_parts", rendered.alias("rendered"))
        .select("conv_id", "part", "n_parts", "rendered.*")
    )


def _split_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each ``part`` with its sorted ``messages`` and its conversation's length, ``n_rows``."""
    order_cols = turns_df.columns[1:]
    messages = sort_array(collect_list(struct(*order_cols))).alias("messages")

    def aggregate_single_part(df: DataFrame) -> DataFrame:
        conversations_df = df.groupBy("conv_id").agg(
            count("*").alias("n_rows"), messages
        )
        return conversations_df.selectExpr("*", "0L AS part", "1L AS n_parts")

    oversized_df = materialize(
        compute_group_sizes(turns_df, ["conv_id"]).where(col("n_rows") > turns_per_part)
    )
    if oversized_df.isEmpty():
        return aggregate_single_part(turns_df)

    hot_keys = HotKeys(turns_df, ["conv_id"], order_cols)
    short_df = lookup(
        turns_df, oversized_df, ["conv_id"], "left_anti", match_nulls=True, hot=hot_keys
    )
    long_df = lookup(
        turns_df, oversized_df, ["conv_id"], "inner", match_nulls=True, hot=hot_keys
    )
    multipart_df = (
        scan(long_df, ["conv_id"], order_cols, {"place": position()}, oversized_df)
        .groupBy(
            "conv_id",
            "n_rows",
            floor((col("place") - 1) / turns_per_part).alias("part"),
        )
        .agg(messages)
        .withColumn("n_parts", ceil(col("n_rows") / turns_per_part))
    )
    return aggregate_single_part(short_df).unionByName(multipart_df)


def _render_template(template: ChatTemplate, *columns: Column) -> Column:
    @arrow_udf(from_arrow_type(RENDERED_TYPE))
    def render(parts: pa.Array, first_indices: pa.Array, lengths: pa.Array) -> pa.Array:
        messages = (
            [(turn["role"], turn["text"]) for turn in part.as_py()] for part in parts
        )
        rendered_parts = map(
            template.render, messages, first_indices.to_pylist(), lengths.to_pylist()
        )
        return pa.array(list(rendered_parts), RENDERED_TYPE)

    return render(*columns)
