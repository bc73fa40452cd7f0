"""Format multimodal conversations (text, images, audio and documents) as training text.

Each turn is rendered as `<|im_start|>role\\ncontent<|im_end|>\\n`. Its content is a list of typed parts:
text is rendered inline, and any other part becomes a numbered placeholder such as `<|image_1|>`, which
the model's data loader later expands. Only the template emits `<|`. In message text and roles it is
escaped by inserting a backslash between the two characters (in addition to any already there), so a
message cannot inject a turn or a placeholder.
"""

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pagemill.llm.batches import Converter, make_chunked_udf, sanitize_text
from pagemill.llm.vocabularies import (
    RANKS_FILE,
    count_tokens,
    build_tiktoken_encoding,
    read_vocabulary,
)
from pagemill.operators.ordered import PartitionedHistories
from pagemill.scratch import ScratchTable

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# A newline terminates the role, so newlines within a role are replaced with this token.
_ROLE_NEWLINE_TOKEN = "<|lf|>"

_PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_TYPE = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _PART_FIELDS.items())}>"

_FORMATTED_COLUMNS = (
    "text string, n_turns long, n_tokens long, loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<type: string, uri: string, start: long, end: long, n_tokens: long>>"
)

_CONTROL_TOKEN_START_PATTERN = re.compile(r"<(\\*+)\|")


def content_part(part_type: str, **fields: Column | str) -> Column:
    """Build a content part struct from `text`, or from `uri` with `width` and `height`, `seconds` or `pages`."""
    columns = {
        name: col(value) if isinstance(value, str) else value
        for name, value in fields.items()
    }
    columns["type"] = lit(part_type)
    if unknown_fields := columns.keys() - _PART_FIELDS.keys():
        raise ValueError(f"parts have no field {', '.join(sorted(unknown_fields))}")
    return struct(
        *(
            columns.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type in _PART_FIELDS.items()
        )
    )


class PartVisitor(ABC):
    """Visitor that dispatches on part type. A missing type defaults to text, and null parts are skipped."""

    def visit(self, part: dict | None) -> None:
        if part is not None:
            getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_other)(part)

    @abstractmethod
    def visit_text(self, part: dict) -> None: ...

    @abstractmethod
    def visit_image(self, part: dict) -> None: ...

    @abstractmethod
    def visit_audio(self, part: dict) -> None: ...

    @abstractmethod
    def visit_document(self, part: dict) -> None: ...

    @abstractmethod
    def visit_other(self, part: dict) -> None: ...


@dataclass(frozen=True)
class PlaceholderTokenConfig:
    """Settings that determine how many tokens each placeholder type expands to.

    Images are downscaled to fit `max_image_side` and use one token per square patch. Missing or invalid
    dimensions default to `max_image_side` for images, `assumed_seconds` for audio, and one page for
    documents.
    """

    patch_pixels: int = 28
    max_image_side: int = 1344
    tokens_per_second: float = 25.0
    assumed_seconds: float = 30.0
    tokens_per_page: int = 768


def _get_dimension_or_default(part: dict, name: str, default: float) -> float:
    value = part.get(name)
    return value if value is not None and 0 < value < 2**31 else default


class _ConversationRenderer(PartVisitor):
    """Renders turns in order, recording attachment offsets and loss spans."""

    def __init__(
        self,
        expansion: PlaceholderTokenConfig,
        trained_role: str,
        count_text_tokens: Callable[[str], int],
    ):
        self._expansion = expansion
        self._trained_role = trained_role
        self._text_tokens = count_text_tokens
        self._pieces = []
        self._length = 0
        self._tokens = 0
        self._loss_spans, self._attachments = [], []
        self._waiting_text, self._is_trained = [], False

    def flatten(self, turns: list[dict]) -> tuple:
        for turn in turns:
            self._is_trained = turn["role"] == self._trained_role
            header = (
                _escape_control_tokens(turn["role"]).replace("\n", _ROLE_NEWLINE_TOKEN)
                + "\n"
            )
            self._write(TURN_START + header, 1 + self._text_tokens(header))
            for part in turn["parts"] or ():
                self.visit(part)
            self._flush_text()
            self._write(TURN_END + "\n", 2)
        return (
            "".join(self._pieces),
            len(turns),
            self._tokens,
            self._loss_spans,
            self._attachments,
        )

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, since a control token could span parts.
        self._waiting_text.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        max_side = self._expansion.max_image_side
        patch_size = self._expansion.patch_pixels
        sides = [
            _get_dimension_or_default(part, name, max_side)
            for name in ("width", "height")
        ]
        self._attach(
            part,
            math.prod(
                math.ceil(side * max_side / (max(*sides, max_side) * patch_size))
                for side in sides
            ),
        )

    def visit_audio(self, part: dict) -> None:
        seconds = _get_dimension_or_default(
            part, "seconds", self._expansion.assumed_seconds
        )
        self._attach(part, math.ceil(seconds * self._expansion.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(
            part,
            _get_dimension_or_default(part, "pages", 1)
            * self._expansion.tokens_per_page,
        )

    def visit_other(self, part: dict) -> None:
        self._attach(part, 1, "attachment")

    def _attach(self, part: dict, num_tokens: int, label: str | None = None) -> None:
        self._flush_text()
        span = self._write(
            f"<|{label or part['type']}_{len(self._attachments) + 1}|>", num_tokens
        )
        self._attachments.append((part["type"], part.get("uri"), *span, num_tokens))

    def _flush_text(self) -> None:
        text, self._waiting_text = (
            _escape_control_tokens("".join(self._waiting_text)),
            [],
        )
        span = self._write(text, self._text_tokens(text))
        if text and self._is_trained:
            self._loss_spans.append(span)

    def _write(self, text: str, num_tokens: int) -> tuple[int, int]:
        self._pieces.append(text)
        self._length += len(text)
        self._tokens += num_tokens
        return self._length - len(text), self._length


def _escape_control_tokens(text: str) -> str:
    return _CONTROL_TOKEN_START_PATTERN.sub(r"<\1\\|", text)


def unescape_control_tokens(text: Column) -> Column:
    """Reverse the control token escaping applied by the chat template."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _split_oversized_segments(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Split segments into pieces of at most `max_turns` turns, returning columns place, piece, said and copies.

    A segment can only be oversized if it has duplicate or null turn numbers. Its identical turns are then
    aggregated into counts and its distinct turns are ranked across the cluster, so no single task has to
    process the whole segment.
    """
    oversized = ScratchTable(
        turns_df.groupBy("place").count().where(col("count") > max_turns)
    )
    unsplit_df = turns_df.selectExpr("place", "0L AS piece", "said", "1 AS copies")
    if not oversized.count:
        return unsplit_df
    counts_df = (
        turns_df.join(oversized.rows, "place", "left_semi")
        .groupBy("place", "said")
        .count()
    )
    ranked_df = (
        PartitionedHistories.of(counts_df, "place", ["said"])
        .with_running_sums(stop="count")
        .to_frame()
    )
    pieces_df = ranked_df.selectExpr(
        "*",
        f"explode(sequence((stop - count) DIV {max_turns}, (stop - 1) DIV {max_turns})) AS piece",
    )
    copies_expr = f"int(least(stop, (piece + 1) * {max_turns}) - greatest(stop - count, piece * {max_turns})) AS copies"
    return unsplit_df.join(oversized.rows, "place", "left_anti").union(
        pieces_df.selectExpr("place", "piece", "said", copies_expr)
    )


def format_conversations(
    turns_df: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    content: str = "text",
    *,
    trained_role: str = "assistant",
    expansion: PlaceholderTokenConfig = PlaceholderTokenConfig(),
    segment_turns: int = 1024,
    ranks: str | None = None,
) -> DataFrame:
    """Apply the chat template to a DataFrame with one row per turn.

    Returns columns conv_id, segment, piece, text, n_turns, n_tokens, loss_spans and attachments.

    The `content` column is a string or an array of `PART_TYPE`. Spans are end-exclusive code point
    offsets, and loss spans cover only the text of `trained_role`. n_tokens includes text tokenized with
    the tiktoken file `ranks`, one token per turn marker, and the expanded size of each attachment.

    Turn numbers start at 0 and are bucketed into segments of `segment_turns`. Turns with a null number
    go into a null segment, which comes last. Segments with more than `segment_turns` turns are split into
    pieces. This distributes very long conversations across tasks; concatenating a conversation's rows
    in (segment, piece) order gives its full text.

    Duplicate turns are kept, ordered by role and content. A null role or content is treated as empty,
    rows with a null conv_id form one conversation, and text is never truncated. `turns_df` is scanned
    more than once.
    """
    is_plain_text = dict(turns_df.select(content).dtypes)[content] == "string"
    parts = (
        array(content_part("text", text=sanitize_text(content)))
        if is_plain_text
        else col(content)
    )
    message = struct(
        col(turn).alias("turn"), sanitize_text(role).alias("role"), parts.alias("parts")
    )
    segment_key = struct(
        col(conv_id).alias("conv_id"), floor(col(turn) / segment_turns).alias("segment")
    )
    split_df = _split_oversized_segments(
        turns_df.select(segment_key.alias("place"), message.alias("said")),
        segment_turns,
    )
    # Use a single struct key. Otherwise Spark drops a constant piece from the grouping keys and shuffles again.
    grouped = (
        split_df.withColumn("place", split_df.place.withField("piece", split_df.piece))
        .repartition("place")
        .groupBy("place")
    )

    vocabulary = read_vocabulary(ranks, RANKS_FILE)
    result_type = to_arrow_type(StructType.fromDDL(_FORMATTED_COLUMNS))

    def make_converter() -> Converter:
        make_renderer = partial(
            _ConversationRenderer,
            expansion,
            trained_role,
            partial(count_tokens, build_tiktoken_encoding(vocabulary)),
        )
        return lambda batch: pa.array(
            [make_renderer().flatten(turns) for turns in batch.to_pylist()], result_type
        )

    render_udf = make_chunked_udf(
        make_converter, _FORMATTED_COLUMNS, piece_size=segment_turns
    )
    sorted_turns_df = grouped.agg(
        expr("sort_array(flatten(collect_list(array_repeat(said, copies)))) AS turns")
    )
    return sorted_turns_df.withColumn("flat", render_udf("turns")).select(
        "place.*", "flat.*"
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped (role, text) structs, leaving placeholders intact."""
    turn_pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"

    def parse_turn(turn_text: Column) -> Column:
        role = substring_index(turn_text, "\n", 1)
        return struct(
            unescape_control_tokens(
                replace(role, lit(_ROLE_NEWLINE_TOKEN), lit("\n"))
            ).alias("role"),
            unescape_control_tokens(substr(turn_text, length(role) + 2)).alias("text"),
        )

    return transform(regexp_extract_all(text, lit(turn_pattern)), parse_turn)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped substring of the formatted text for each span."""
    return transform(
        spans,
        lambda span: unescape_control_tokens(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
