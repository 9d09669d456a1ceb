"""Format conversations of typed content parts as training text with a loss mask.

A visitor flattens each turn's parts in order. Text stays inline, while images, audio and documents
are replaced with placeholders and recorded with their URI and expanded token count.

Text is escaped so it cannot be mistaken for a marker or placeholder: a backslash is inserted after the first
character of each literal occurrence, even if backslashes are already there. Removing one restores the text.
"""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from remitlake.llm.batches import Batches, map_batches, slice_batches
from remitlake.llm.frames import broadcast_if_small, materialise_result, to_valid_utf8

PART_SCHEMA = "struct<type string, text string, uri string, width long, height long, seconds double, pages long>"
_FLAT_PART_SCHEMA = "struct<piece string, kind string, uri string, tokens long>"

# Opening and closing markers for each role. Any other role's name is written between the first two `_CUSTOM_ROLE_MARKERS`.
_ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_CUSTOM_ROLE_MARKERS = "[ROLE]", "[CONTENT]", "[/ROLE]"
_PLACEHOLDERS = {
    "image": "[IMAGE]",
    "audio": "[AUDIO]",
    "document": "[DOCUMENT]",
    "other": "[ATTACHMENT]",
}

CONTROL_STRINGS = (
    *sum(_ROLE_MARKERS.values(), ("<s>",)),
    *_CUSTOM_ROLE_MARKERS,
    *_PLACEHOLDERS.values(),
)

_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*(?:{'|'.join(re.escape(control[1:]) for control in CONTROL_STRINGS)}))"
)
_ESCAPED_CONTROL_PATTERN = re.compile(rf"([\[<])\\{_CONTROL_SUFFIX_LOOKAHEAD}")
_TURN_PATTERN = re.compile(
    "|".join(
        f"{re.escape(start_marker)}(?P<{role}>.*?){re.escape(end_marker)}"
        for role, (start_marker, end_marker) in _ROLE_MARKERS.items()
    )
    + "|{}(?P<role>.*?){}(?P<named>.*?){}".format(
        *map(re.escape, _CUSTOM_ROLE_MARKERS)
    ),
    re.DOTALL,
)

_TURN_ORDER = ("turn", "role", "body", "attachments")

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_attachments": pa.int64(),
    }
)


def escape(text: Column) -> Column:
    """Escape control strings in `text`. Null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return F.regexp_replace(
        to_valid_utf8(F.coalesce(text, F.lit(""))),
        rf"([\[<]){_CONTROL_SUFFIX_LOOKAHEAD}",
        r"$1\\",
    )


def unescape(text: str) -> str:
    """Restore the control strings escaped by `escape`."""
    return _ESCAPED_CONTROL_PATTERN.sub(r"\1", text)


class PartVisitor(ABC):
    """Builds a column expression from a `PART_SCHEMA` struct, with one method per type. A null type means text."""

    def visit(self, part: Column) -> Column:
        """Return an expression that dispatches on the part's type."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_other(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column:
        """Handle a text part, which has a `text` field."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """Handle an image part, which has `uri`, `width` and `height` fields."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """Handle an audio part, which has `uri` and `seconds` fields."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """Handle a document part, which has `uri` and `pages` fields."""

    @abstractmethod
    def visit_other(self, part: Column) -> Column:
        """Handle a part of an unknown type."""


@dataclass(frozen=True)
class Flattener(PartVisitor):
    """Flattens a part into its rendered text (`piece`) and, for attachments, its `kind`, `uri` and `tokens` count.

    The fields describe the model's encoders. A size that is missing or not a positive number counts as one unit.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit_text(self, part: Column) -> Column:
        return self._flat(escape(part["text"]), None, F.lit(None), F.lit(0))

    def visit_image(self, part: Column) -> Column:
        width_patches, height_patches = (
            self._units(part[dimension] / self.patch_pixels)
            for dimension in ("width", "height")
        )
        return self._attachment("image", part, width_patches * height_patches)

    def visit_audio(self, part: Column) -> Column:
        return self._attachment(
            "audio", part, self._units(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self._attachment(
            "document", part, self._units(part["pages"]) * self.tokens_per_page
        )

    def visit_other(self, part: Column) -> Column:
        return self._attachment("other", part, F.lit(1))

    @staticmethod
    def _units(size: Column) -> Column:
        return F.when(size.between(1, 2**31), F.ceil(size)).otherwise(1)

    def _attachment(self, kind: str, part: Column, tokens: Column) -> Column:
        return self._flat(F.lit(_PLACEHOLDERS[kind]), kind, part["uri"], tokens)

    @staticmethod
    def _flat(piece: Column, kind: str | None, uri: Column, tokens: Column) -> Column:
        return F.struct(piece, F.lit(kind), uri, tokens).cast(_FLAT_PART_SCHEMA)


def text_parts(text: Column | str) -> Column:
    """Build the `parts` array for a text-only turn."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    flattener: PartVisitor = Flattener(),
    segment_turns: int = 256,
    learn_end: bool = False,
    section_rows: int = 1024,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (an array of `PART_SCHEMA`), joining parts with newlines.

    Returns one row per `conv_id` and `segment` of `segment_turns` turn numbers, so a typical conversation
    is one row and a very long one is spread across tasks. Each row has `text`, `n_turns`, `loss_spans` covering
    the assistant's content (and its end markers, if `learn_end`), `attachments` in placeholder order, and
    their total token count as `attachment_tokens`. Offsets are zero-based and measured in code points.

    Duplicate or null turn numbers can skew a segment. A segment with more than `section_rows` turns is split
    into several rows, ordered by `section`. All other segments have `section` 0.

    Turns with a null number sort last, in a null segment. Ties are broken by role and content, and duplicate
    rows are kept. Null roles, texts and parts are treated as empty; rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    role = F.coalesce("role", F.lit(""))
    flat_parts = F.transform(F.coalesce("parts", F.array()), flattener.visit)
    segment = F.floor(F.col("turn") / segment_turns)
    flattened = turns.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        role.alias("role"),
        flat_parts.alias("flat"),
    )
    rendered = _with_sections(
        flattened.withColumns(_render_turn_columns()).drop("flat"), section_rows
    )

    turn_length = F.length("opening") + F.length("body") + F.length("closing")
    section_window = Window.partitionBy("conv_id", "segment", "section").orderBy(
        *_TURN_ORDER
    )
    turn_end = F.sum(turn_length).over(
        section_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = rendered.withColumn(
        "start", turn_end - F.length("closing") - F.length("body")
    )

    start = F.col("start")
    loss_length = F.length("body") + (F.length("closing") if learn_end else 0)
    turn_struct = F.struct(
        start,
        F.concat("opening", "body", "closing").alias("text"),
        F.when(
            F.col("role") == "assistant",
            F.struct(start, (start + loss_length).alias("end")),
        ).alias("loss"),
        F.transform(
            "attachments",
            lambda attachment: attachment.withField(
                "offset", attachment["offset"] + start
            ),
        ).alias("attachments"),
    )
    grouped = with_offsets.groupBy("conv_id", "segment", "section").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("pieces")
    )
    formatted = grouped.select(
        "conv_id",
        "segment",
        "section",
        F.array_join("pieces.text", "").alias("text"),
        F.size("pieces").alias("n_turns"),
        F.array_compact("pieces.loss").alias("loss_spans"),
        F.flatten("pieces.attachments").alias("attachments"),
    )
    return formatted.withColumn(
        "attachment_tokens", _array_sum(F.col("attachments.tokens"))
    )


def _with_sections(turns: DataFrame, section_rows: int) -> DataFrame:
    """Add `section`. Skewed segments are detected from the key columns alone, and only their turns are numbered."""
    segment_key = F.struct("conv_id", "segment")
    with_default_section = turns.withColumn("section", F.lit(0).cast("long"))
    segment_sizes = turns.groupBy("conv_id", "segment").count()
    skewed_keys = segment_sizes.where(F.col("count") > section_rows).select(
        segment_key.alias("crowded")
    )
    if skewed_keys.isEmpty():
        return with_default_section
    skewed_keys = broadcast_if_small(
        materialise_result(skewed_keys, "crowded-segments")
    )
    is_skewed = segment_key == F.col("crowded")

    # Use the source partition id as the last range key, so that runs of identical turns are also split evenly.
    sort_keys = "conv_id", "segment", *_TURN_ORDER, "origin"
    skewed_turns = turns.withColumn("origin", F.spark_partition_id()).join(
        skewed_keys, is_skewed, "left_semi"
    )
    ordered = (
        skewed_turns.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    sectioned = ordered.withColumn(
        "section", F.expr(f"monotonically_increasing_id() DIV {section_rows:d}")
    )
    return with_default_section.join(skewed_keys, is_skewed, "left_anti").unionByName(
        materialise_result(sectioned, "crowded-turns")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _render_turn_columns() -> dict[str, Column]:
    """Build the columns for a turn's markers, body and attachments, with offsets relative to the body."""
    opening = F.concat(
        F.lit(_CUSTOM_ROLE_MARKERS[0]),
        escape(F.col("role")),
        F.lit(_CUSTOM_ROLE_MARKERS[1]),
    )
    closing = F.lit(_CUSTOM_ROLE_MARKERS[2])
    for role, (start_marker, end_marker) in _ROLE_MARKERS.items():
        opening = F.when(F.col("role") == role, start_marker).otherwise(opening)
        closing = F.when(F.col("role") == role, end_marker).otherwise(closing)

    def build_attachment(part: Column, index: Column) -> Column:
        offset = _array_sum(
            F.transform(
                F.slice("flat", 1, index),
                lambda previous_part: F.length(previous_part["piece"]) + 1,
            )
        )
        return F.when(
            part["kind"].isNotNull(),
            part.dropFields("piece").withField("offset", offset),
        )

    body = F.array_join("flat.piece", "\n")
    attachments = F.array_compact(F.transform("flat", build_attachment))
    return {
        "opening": opening,
        "body": body,
        "closing": closing,
        "attachments": attachments,
    }


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in a formatted text."""
    for match in _TURN_PATTERN.finditer(text):
        yield (
            match.lastgroup if match["role"] is None else unescape(match["role"])
        ), unescape(match[match.lastgroup])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute digests of formatted segments, to verify that no turn was lost or injected and the loss mask is correct.

    Returns, per `conv_id`: `n_turns` and the SHA-256 of all roles and texts, each followed by a newline; the length
    and SHA-256 of the unescaped text in the loss spans; `formatted_chars` and `n_attachments`. Hashing is
    sequential, so a conversation's segments are streamed through a single task, one at a time.
    """
    attachment_count = F.size("attachments").alias("attachments")
    segments = formatted.select(
        F.col("conv_id").cast("long"),
        "segment",
        "section",
        "text",
        "loss_spans",
        attachment_count,
    )
    ordered = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("segment"), "section"
    )
    return map_batches(
        ordered, _digest_conversations, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _digest_conversations(batches: Batches) -> Batches:
    segments = (
        segment for batch in slice_batches(batches) for segment in batch.to_pylist()
    )
    digests = (
        {"conv_id": conv_id, **_digest_conversation(group)}
        for conv_id, group in groupby(segments, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 4096)):
        yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)


def _digest_conversation(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_attachments"), 0
    )
    for segment in segments:
        for role, text in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(segment["text"])
        counts["n_attachments"] += segment["attachments"]
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
