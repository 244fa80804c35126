"""Format conversations for training with a compiled chat template, and audit the output."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthgrid.llm.batches import SLICE_BYTES, Batches
from hearthgrid.llm.frames import text_or_empty
from hearthgrid.llm.templates import Template
from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

TURNS_PER_PART = 256
ROWS_PER_BATCH = 2_000

PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its turn delimiters, and a regex that captures each turn's role and text."""

    source: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters and cannot hold a backslash."
            )

    def escaper(self):
        """Return a function that doubles backslashes and inserts one into every control string.

        Matching is case-insensitive, so no tokenizer can find a control string in escaped text.
        """
        prefix_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.control_strings
        )
        return partial(
            re.compile("|".join([r"\\", *prefix_patterns]), re.IGNORECASE).sub,
            r"\g<0>\\",
        )


def unescape(text: str) -> str:
    """Reverse the escaping applied by `ChatFormat.escaper`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


TAGGED_CHAT_FORMAT = ChatFormat(
    source="""
        {%- for message in messages -%}
            <turn><role>{{ message.role }}</role>
            {%- if message.role == trained_role -%}
                {% generation %}{{ message.content }}{% endgeneration %}
            {%- else -%}
                {{ message.content }}
            {%- endif -%}
            {{ '</turn>\\n' }}
        {%- endfor -%}
        {%- if add_generation_prompt -%}
            <turn><role>{{ trained_role }}</role>
        {%- endif -%}
    """,
    control_strings=("<turn>", "</turn>", "<role>", "</role>"),
    turn_pattern=r"(?s)<turn><role>(.*?)</role>(.*?)</turn>\n",
    constants={"trained_role": "assistant", "add_generation_prompt": False},
)


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffered_chars = [], 0
    for row in rows:
        buffer.append(row)
        buffered_chars += len(row.get("text", ""))
        if len(buffer) == ROWS_PER_BATCH or buffered_chars > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = TAGGED_CHAT_FORMAT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations into rows of `conv_id`, `first_turn`, `text` and `loss_spans`.

    Long conversations are split into parts and rendered in parallel. Concatenate the parts in
    `first_turn` order to get the full text. Spans are code point offsets within a part.

    Turns are ordered by `turn` (nulls last), then by role and text. A null role or text becomes an
    empty string, duplicate rows count as separate turns, and rows with a null `conv_id` form one
    conversation. Empty input returns an empty DataFrame.
    """
    template = Template(chat_format.source, chat_format.constants)
    escape = chat_format.escaper()

    def render_parts(batches: Batches) -> Iterator[dict]:
        for (segment, first_turn, total_turns), rows in groupby(
            _rows(batches), itemgetter(*segment_cols)
        ):
            messages = (
                {"role": escape(r["role"]), "content": escape(r["text"])} for r in rows
            )
            while part_messages := list(islice(messages, turns_per_part)):
                text, spans = template.render(part_messages, first_turn, total_turns)
                yield dict(
                    zip(
                        PARTS_SCHEMA.names,
                        (segment["conv_id"], first_turn, text, spans),
                    )
                )
                first_turn += len(part_messages)

    segment_cols = ("segment", "first", "total")
    segment_number = F.floor(F.col("turn") / turns_per_part).alias("number")
    turns = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id"), segment_number).alias(
            "segment"
        ),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    conv_window = Window.partitionBy("segment.conv_id")
    running_total = F.sum("count").over(
        conv_window.orderBy(F.asc_nulls_last("segment.number"))
    )
    segments = turns.groupBy("segment").count()
    segments = segments.select(
        "segment", running_total - F.col("count"), F.sum("count").over(conv_window)
    )
    return (
        turns.join(segments.toDF(*segment_cols), "segment")
        .repartition("segment")
        .sortWithinPartitions("segment", F.asc_nulls_last("turn"), "role", "text")
        .mapInArrow(
            lambda batches: _rows_to_batches(render_parts(batches), PARTS_SCHEMA),
            from_arrow_schema(PARTS_SCHEMA),
        )
    )


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], turn_pattern: str
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        text = part["text"]
        formatted_chars += len(text)
        for role, content in re.findall(turn_pattern, text):
            turns_hash.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(DIGESTS_SCHEMA.names, values))


def audit_conversations(
    formatted_df: DataFrame, chat_format: ChatFormat = TAGGED_CHAT_FORMAT
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss-span text.

    Results are derived only from the formatted text and its spans. Hashing is sequential, so all
    parts of a conversation are streamed in order through a single task.
    """

    def compute_digests(batches: Batches) -> Batches:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        return _rows_to_batches(
            (
                _digest_conversation(*group, chat_format.turn_pattern)
                for group in conversations
            ),
            DIGESTS_SCHEMA,
        )

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(compute_digests, from_arrow_schema(DIGESTS_SCHEMA))
