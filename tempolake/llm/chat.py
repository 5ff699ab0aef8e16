"""Format multimodal conversations (text, images, audio, documents) as training text using only built-in functions.

Each turn is rendered as `<|start|>role<|message|>content<|end|>`. Attachments appear in the content as numbered
placeholders such as `<|image_2|>`, which the model later expands into multiple tokens.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    first,
    floor,
    format_string,
    isnull,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tempolake.llm.rows import let
from tempolake.operators.joins import materialize_join_side

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}

# Control tokens reserved by tokenizers: anything starting with `<|`, plus <s>, </s>, [INST] and [/INST].
# The pattern matches only the first character, even when it is already followed by backslashes.
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"
_SEGMENT_KEY = ("conv_id", "segment")


def escape(text: Column) -> Column:
    """Escape control tokens by inserting a backslash after their first character. Other text is unchanged."""
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Unescape control tokens. This is the exact inverse of `escape`."""
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


class PartVisitor(ABC):
    """Visitor that builds a column expression from a content part, with one method per part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type, treating a null type as text and an unknown type as a document."""
        part_type = coalesce(part.type, lit("text"))
        return (
            when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


def _build_flat_part(
    part_type: str, tokens: Column, text: Column | None = None
) -> Column:
    content = lit(None).cast("string") if text is None else text
    return struct(
        lit(part_type).alias("type"),
        content.alias("text"),
        ceil(tokens).cast("long").alias("tokens"),
    )


def _valid_size_or_default(size: Column, default: float) -> Column:
    return when((size > 0) & (size < 1e6), size).otherwise(default)


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flatten each part to a `type, text, tokens` struct, using defaults for missing or out-of-range sizes.

    Token counts are derived from the size of an attachment and estimated from the byte length of a text.
    """

    bytes_per_token: int = 4
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    usual_image_pixels: int = 448
    usual_audio_seconds: float = 30.0

    def text(self, part: Column) -> Column:
        text = coalesce(part.text, lit(""))
        return _build_flat_part(
            "text", octet_length(text) / self.bytes_per_token, escape(text)
        )

    def image(self, part: Column) -> Column:
        width, height = (
            _valid_size_or_default(dim, self.usual_image_pixels)
            for dim in (part.width, part.height)
        )
        return _build_flat_part(
            "image", ceil(width / self.patch_pixels) * ceil(height / self.patch_pixels)
        )

    def audio(self, part: Column) -> Column:
        return _build_flat_part(
            "audio",
            _valid_size_or_default(part.seconds, self.usual_audio_seconds)
            * self.tokens_per_second,
        )

    def document(self, part: Column) -> Column:
        return _build_flat_part(
            "document", _valid_size_or_default(part.pages, 1) * self.tokens_per_page
        )


def text_to_parts(text: Column) -> Column:
    """Wrap plain text in a single-element parts array."""
    return array(struct(lit("text").alias("type"), text.alias("text")))


def _normalize_part_schema(part: Column, input_schema: StructType) -> Column:
    fields = {
        name: part[name] if name in input_schema.names else lit(None)
        for name in PART_FIELDS
    }
    return struct(
        *(
            field.try_cast(PART_FIELDS[name]).alias(name)
            for name, field in fields.items()
        )
    )


def _visit_parts(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Explode turns into parts and apply the visitor. `opens` and `closes` flag a turn's first and last part."""
    part = _normalize_part_schema(
        col("part"), turns.schema["parts"].dataType.elementType
    )
    return (
        turns.withColumn(
            "turn_no",
            row_number().over(
                Window.partitionBy(*_SEGMENT_KEY).orderBy("turn", "role", "parts")
            ),
        )
        .withColumn("n_parts", array_size("parts"))
        .select("*", posexplode_outer("parts").alias("part_no", "part"))
        .select("*", visitor.visit(part).alias("piece"))
        .select(
            *_SEGMENT_KEY,
            "turn_no",
            "part_no",
            "role",
            expr("coalesce(part_no = 0, true) AS opens"),
            expr("coalesce(part_no = n_parts - 1, true) AS closes"),
            part.uri.alias("uri"),
            "piece.*",
        )
    )


def _with_part_layout(parts: DataFrame) -> DataFrame:
    """Add each part's `content`, prefix (`lead`), suffix (`tail`), and offset and length in the segment text."""
    cumulative = (
        Window.partitionBy(*_SEGMENT_KEY)
        .orderBy("turn_no", "part_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header = concat(lit(START), escape(col("role")), lit(MESSAGE))
    parts = parts.withColumn(
        "number", count_if(col("type") != "text").over(cumulative)
    ).withColumns(
        {
            "lead": when(col("opens"), header).otherwise("\n"),
            "content": coalesce("text", format_string("<|%s_%d|>", "type", "number")),
            "tail": when(col("closes"), END).otherwise(""),
        }
    )
    span_cols = {}
    for prefix, length_fn in (("", length), ("byte_", octet_length)):
        end = F.sum(length_fn("lead") + length_fn("content") + length_fn("tail")).over(
            cumulative
        ) - length_fn("tail")
        span_cols |= {
            f"{prefix}start": end - length_fn("content"),
            f"{prefix}length": length_fn("content").cast("long"),
        }
    return parts.withColumns(span_cols)


def _collect_ordered(*fields: Column | str, where: str = "true") -> Column:
    """Collect `fields` from the parts matching `where` into an array, ordered by turn and part."""
    entry = struct("turn_no", "part_no", struct(*fields).alias("fields"))
    return sort_array(collect_list(when(expr(where), entry)))["fields"]


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartFlattener(),
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Format `conv_id, turn, role, parts` rows as training text. Each part is a struct with any of `PART_FIELDS`.

    Returns one row per `conv_id` and `segment`. A segment spans `turns_per_segment` turn numbers, so no task has
    to hold all of a long conversation. Concatenating a conversation's `n_segments` segments gives its full text.

    - `formatted` is the rendered text, with the parts of a turn separated by newlines.
    - `loss_spans` marks each assistant text part with a zero-based `start, length`, in code points and in bytes.
    - `attachments` lists `number, type, uri, start, tokens` in placeholder order.
    - `expanded_tokens` is the token count of all parts, plus four per turn for the delimiters and role.

    Null roles, null texts and turns without parts are treated as empty. Texts are never truncated. Rows with a null
    `conv_id` form one conversation, and rows with a null `turn` form a final, null segment. Rows with the same turn
    number, including duplicates, are all kept and ordered by role and content. Other columns are ignored.
    """
    segment = floor(col("turn") / turns_per_segment).alias("segment")
    turns = turns.select(
        "conv_id", segment, "turn", coalesce("role", lit("")).alias("role"), "parts"
    )
    parts = _with_part_layout(_visit_parts(turns, visitor))
    loss_filter = "type = 'text' AND role = 'assistant'"
    segments = parts.groupBy(*_SEGMENT_KEY).agg(
        count_if("opens").alias("n_turns"),
        array_join(
            _collect_ordered(concat("lead", "content", "tail").alias("text"))["text"],
            "",
        ).alias("formatted"),
        _collect_ordered(
            "start", "length", "byte_start", "byte_length", where=loss_filter
        ).alias("loss_spans"),
        _collect_ordered(
            "number", "type", "uri", "start", "tokens", where="type <> 'text'"
        ).alias("attachments"),
        (F.sum("tokens") + 4 * count_if("opens")).alias("expanded_tokens"),
    )
    segment_counts = (
        turns.select(*_SEGMENT_KEY)
        .distinct()
        .groupBy(col("conv_id").alias("long_id"))
        .count()
    )
    long_conversations = materialize_join_side(
        segment_counts.filter("count > 1"), "long-conversations"
    )
    with_counts = segments.join(long_conversations, expr("conv_id <=> long_id"), "left")
    return with_counts.select(
        *segments.columns, coalesce("count", lit(1)).alias("n_segments")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of `role, text` structs, leaving attachment placeholders in place."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, MESSAGE, 1), lit(len(START) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, MESSAGE, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{END}\E"), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_spans(text_bytes: Column) -> Column:
        def slice_span(span: Column) -> Column:
            return substr(
                text_bytes,
                (span.byte_start + 1).cast("int"),
                span.byte_length.cast("int"),
            ).cast("string")

        return transform(loss_spans, lambda span: unescape(slice_span(span)))

    return let(formatted.cast("binary"), extract_spans)


def _compute_digests(turns_text: Column, loss_text: Column) -> Column:
    return struct(
        sha2(turns_text, 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
    )


def audit_chats(segments: DataFrame) -> DataFrame:
    """Compute per-conversation digests from the formatted text and loss mask, for validation against the source.

    Each digest hashes a single string, so multi-segment conversations must be collected into one row first.
    """
    parsed = segments.select(
        *_SEGMENT_KEY,
        expr("n_segments = 1 AS is_whole"),
        parse_turns(col("formatted")).alias("turns"),
        array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "").alias(
            "loss"
        ),
        length("formatted").alias("chars"),
    )
    turns_text = array_join(
        transform("turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))),
        "",
    )
    entry = struct(isnull("segment"), "segment", turns_text.alias("lines"), "loss")
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        first(when(col("is_whole"), _compute_digests(turns_text, col("loss")))).alias(
            "digests"
        ),
        sort_array(collect_list(when(~col("is_whole"), entry))).alias("segments"),
        F.sum("chars").alias("formatted_chars"),
    )
    multi_segment_digests = _compute_digests(
        array_join("segments.lines", ""), array_join("segments.loss", "")
    )
    conversations = conversations.withColumn(
        "digests", coalesce("digests", multi_segment_digests)
    )
    return conversations.select("conv_id", "n_turns", "digests.*", "formatted_chars")
