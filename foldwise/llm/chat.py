"""Format multimodal conversations for training using native DataFrame functions.

A visitor renders each typed content part. Text is escaped, while an image, audio clip or document
becomes a placeholder, a URI and the number of tokens that the model's encoder will substitute for
the placeholder.

Escaping doubles each backslash and inserts the empty escape sequence ``\\&`` into each control
string. This prevents content from injecting control strings and is fully reversible.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.rows import column

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ATTACHMENT_KINDS = ("image", "audio", "document")


def content_part(kind: str, **fields: Column) -> Column:
    """Build a content part struct of the given kind. Omitted ``PART_FIELDS`` default to null."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"A part has no fields {sorted(unknown)}")
    values = {**fields, "type": F.lit(kind)}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format: ``turn_start``, role, ``role_end``, content, ``turn_end``.

    ``reserved`` lists additional tokenizer control strings that must also be escaped in content.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    placeholder: str = "<|{kind}|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        for marker in self.control_strings:
            if len(marker) < 2 or {"\\", "&"} & set(marker):
                raise ValueError(
                    f"{marker!r} must be longer than a character and free of \\ and &"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """All delimiters, attachment placeholders and reserved strings."""
        placeholders = [self.placeholder.format(kind=kind) for kind in ATTACHMENT_KINDS]
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            *placeholders,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape control strings, including trailing prefixes that the next part could complete."""
        markers = self.control_strings
        prefixes = sorted(
            {marker[:end] for marker in markers for end in range(1, len(marker))}
        )
        patterns = [
            *map(_escape_regex, markers),
            *(rf"{_escape_regex(prefix)}\z" for prefix in prefixes),
        ]
        first_chars = _escape_regex("".join(sorted({marker[0] for marker in markers})))
        escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(
            escaped, f"(?s)(?=[{first_chars}])(?={'|'.join(patterns)}).", r"$0\\&"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`. Also works on concatenated escaped strings."""
        return F.regexp_replace(text, r"\\(?:&|(\\))", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Renders a part as ``(kind, text, uri, n_tokens)``. Subclass to support other encoders.

    Missing or non-positive attachment dimensions count as one patch, audio frame or page.
    """

    template: ChatTemplate = ChatTemplate()
    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Unknown types are treated as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render escaped text with no attachment tokens."""
        text = self.template.escape(F.coalesce(part["text"], F.lit("")))
        return _rendered_part("text", text, F.lit(None), F.lit(0))

    def visit_image(self, part: Column) -> Column:
        """Render an image with one token per square patch."""
        patches_x, patches_y = (
            _ceil_to_positive_count(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self._attachment("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio clip with a fixed number of tokens per second."""
        n_frames = _ceil_to_positive_count(
            part["seconds"] * self.audio_tokens_per_second
        )
        return self._attachment("audio", part, n_frames)

    def visit_document(self, part: Column) -> Column:
        """Render a document with a fixed number of tokens per page."""
        return self._attachment(
            "document",
            part,
            _ceil_to_positive_count(part["pages"]) * self.tokens_per_page,
        )

    def _attachment(self, kind: str, part: Column, n_tokens: Column) -> Column:
        placeholder = F.lit(self.template.placeholder.format(kind=kind))
        return _rendered_part(kind, placeholder, part["uri"], n_tokens)


def format_turns(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    parts_column: str = "parts",
) -> DataFrame:
    """Apply the chat template to each message. ``parts_column`` holds :func:`content_part` arrays.

    Output columns: ``conv_id``, ``turn``, ``role`` and the unescaped ``content``; ``formatted``;
    ``loss_start`` and ``loss_end``, which delimit the content for ``trained_roles`` and are equal
    for other roles; and ``attachments``, in order, each with ``kind``, ``uri``, the ``offset`` of
    its placeholder and its expanded ``n_tokens``. Offsets are zero-based, in code points.

    Requires no shuffle or aggregation, so conversations can be any length. Null roles, texts, parts
    and part lists are treated as empty. Text is never truncated. Duplicate rows remain separate
    turns. Other columns are ignored. Empty input produces no rows.
    """
    template = visitor.template
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    turns = messages.select(
        column(conversation_column).alias("conv_id"),
        column(turn_column).alias("turn"),
        F.coalesce(column(role_column), F.lit("")).alias("role"),
        F.coalesce(F.transform(column(parts_column), visitor.visit), F.array()).alias(
            "pieces"
        ),
    ).withColumns({"head": header, "content": F.array_join("pieces.text", "")})
    loss_start = F.length("head").cast("long")
    loss_length = F.when(
        F.col("role").isin(*trained_roles), F.length("content")
    ).otherwise(0)
    return turns.select(
        "conv_id",
        "turn",
        "role",
        template.unescape(F.col("content")).alias("content"),
        F.concat("head", "content", F.lit(template.turn_end)).alias("formatted"),
        loss_start.alias("loss_start"),
        (loss_start + loss_length).alias("loss_end"),
        _extract_attachments(F.col("pieces"), loss_start).alias("attachments"),
    )


def assemble_conversations(turns: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Concatenate the output of :func:`format_turns` into one training text per conversation.

    Output columns: ``conv_id``; ``section``; ``formatted``; ``loss_mask``, with each turn's
    ``start``, ``loss_start`` and ``loss_end``; ``attachments``; and ``attachment_tokens``, their
    total token count.

    By default, the whole conversation is section 0 and must fit within Spark's string size limit.
    With ``max_chars``, it is split at turn boundaries: section ``i`` contains the turns that start
    in ``[i * max_chars, (i + 1) * max_chars)``. Turns are ordered by number (nulls last), then by
    role and content. Rows with a null conversation id are grouped into one conversation.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "content"
    )
    preceding = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    with_offsets = turns.withColumn(
        "start", F.zeroifnull(F.sum(F.length("formatted")).over(preceding))
    )
    section = F.expr(f"start DIV {max_chars}" if max_chars else "0L").alias("section")
    turn_struct = F.struct(
        "start", "formatted", "loss_start", "loss_end", "attachments"
    )

    def get_offset(turn: Column) -> Column:
        return turn["start"] - F.col("first")

    def build_loss_mask(turn: Column) -> Column:
        bounds = [
            (get_offset(turn) + turn[name]).alias(name)
            for name in ("loss_start", "loss_end")
        ]
        return F.struct(get_offset(turn).alias("start"), *bounds)

    def shift_attachment_offsets(turn: Column) -> Column:
        return F.transform(
            turn["attachments"],
            lambda x: x.withField("offset", get_offset(turn) + x["offset"]),
        )

    return (
        with_offsets.groupBy("conv_id", section)
        .agg(
            F.min("start").alias("first"),
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
        )
        .select(
            "conv_id",
            "section",
            F.array_join("turns.formatted", "").alias("formatted"),
            F.transform("turns", build_loss_mask).alias("loss_mask"),
            F.flatten(F.transform("turns", shift_attachment_offsets)).alias(
                "attachments"
            ),
        )
        .withColumn("attachment_tokens", _total(F.col("attachments.n_tokens")))
    )


def parse_turns(formatted: Column, loss_mask: Column, template: ChatTemplate) -> Column:
    """Parse formatted text back into unescaped ``(role, content, trained)`` for each turn.

    ``trained`` is the text selected by the loss mask. Attachments remain as placeholders.
    """

    def parse_turn(text: Column, mask: Column) -> Column:
        fields = F.split(
            F.substr(text, F.lit(len(template.turn_start) + 1)), role_end_pattern, 2
        )
        loss_length = mask["loss_end"] - mask["loss_start"]
        trained_text = F.substr(
            text, mask["loss_start"] - mask["start"] + 1, loss_length
        )
        parsed = {"role": fields[0], "content": fields[1], "trained": trained_text}
        return F.struct(
            *(template.unescape(value).alias(name) for name, value in parsed.items())
        )

    role_end_pattern = _escape_regex(template.role_end)
    turn_texts = F.array_remove(
        F.split(formatted, _escape_regex(template.turn_end)), ""
    )
    return F.zip_with(turn_texts, loss_mask, parse_turn)


def _rendered_part(kind: str, text: Column, uri: Column, n_tokens: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        text.alias("text"),
        uri.cast("string").alias("uri"),
        n_tokens.cast("long").alias("n_tokens"),
    )


def _ceil_to_positive_count(value: Column) -> Column:
    return F.greatest(F.ceil(value).try_cast("int"), F.lit(1)).cast("long")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _extract_attachments(parts: Column, start: Column) -> Column:
    """Extract attachments and their offsets from a turn whose content begins at ``start``."""

    def accumulate(acc: Column, part: Column) -> Column:
        fields = {name: part[name] for name in ("kind", "uri")}
        fields |= {"offset": acc["offset"], "n_tokens": part["n_tokens"]}
        attachment = F.struct(*(value.alias(name) for name, value in fields.items()))
        attachments = F.when(part["kind"] == "text", acc["found"])
        return F.struct(
            (acc["offset"] + F.length(part["text"])).alias("offset"),
            attachments.otherwise(F.array_append(acc["found"], attachment)).alias(
                "found"
            ),
        )

    empty = F.array().cast(
        "array<struct<kind: string, uri: string, offset: long, n_tokens: long>>"
    )
    return F.aggregate(
        parts, F.struct(start.alias("offset"), empty.alias("found")), accumulate
    )["found"]
